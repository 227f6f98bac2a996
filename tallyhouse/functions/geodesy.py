"""Points and distances on the WGS84 ellipsoid. Angles are in degrees and lengths in metres."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from tallyhouse.functions.sql import sql_let

# WGS84 ellipsoid parameters.
EQUATORIAL_RADIUS = 6_378_137.0
FLATTENING = 1 / 298.257223563
POLAR_RADIUS = EQUATORIAL_RADIUS * (1 - FLATTENING)
MEAN_RADIUS = (2 * EQUATORIAL_RADIUS + POLAR_RADIUS) / 3

POINT_TYPE = "struct<lon:double,lat:double>"

# Within this range, ``chord_to_surface_distance`` is accurate to 0.1 micrometres.
SHORT_RANGE_METRES = 1500.0


def point(longitude: str, latitude: str) -> Column:
    """Build a WGS84 point struct, longitude first."""
    return struct(col(longitude).alias("lon"), col(latitude).alias("lat"))


def to_ecef(longitude: str, latitude: str) -> dict[str, Column]:
    """Convert to ECEF ``x``, ``y`` and ``z``, so searches need no special cases for the poles or the antimeridian."""
    return dict(zip("xyz", map(expr, _ecef_sql(longitude, latitude))))


def vector_length(component: str) -> Column:
    """Return a vector's Euclidean norm. ``component`` is a SQL template in which ``{axis}`` stands for x, y and z."""
    return expr(
        f"sqrt({' + '.join(f'pow({component.format(axis=axis)}, 2)' for axis in 'xyz')})"
    )


def chord_distance(first: str, second: str) -> Column:
    """Return the Euclidean distance between two ECEF structs, a lower bound on their geodesic distance."""
    return vector_length(f"{first}.{{axis}} - {second}.{{axis}}")


def chord_to_surface_distance(chord_length: Column) -> Column:
    """Convert a chord length of at most ``SHORT_RANGE_METRES`` to a surface distance."""
    return chord_length + F.pow(chord_length, 3) / (24 * MEAN_RADIUS**2)


def max_candidate_chord(chord_length: Column | float) -> Column | float:
    """Return the longest chord that could still have a shorter surface distance than the given chord.

    The Earth's curvature varies by about 1%, so chord length and surface distance rank pairs slightly differently.
    """
    return chord_length * (1 + 0.002 * (chord_length / MEAN_RADIUS) ** 2) + 1e-6


def z_order_index(longitude: str, latitude: str) -> Column:
    """Return a point's Z-order index at 2 cm resolution. Sorting by it preserves spatial locality."""

    def spread_bits(fraction: str) -> str:
        # Parsing binary digits as base 4 interleaves the bits with zeros.
        return f"CAST(conv(bin(floor({fraction} * {2**31 - 1})), 4, 10) AS BIGINT)"

    return expr(
        f"2 * {spread_bits(f'({longitude} + 180) / 360')} + {spread_bits(f'({latitude} + 90) / 180')}"
    )


def distance(lon_1: str, lat_1: str, lon_2: str, lat_2: str) -> Column:
    """Return the geodesic distance between two points at any range, or null if a coordinate is null."""
    coord_pairs = zip(_ecef_sql(lon_1, lat_1), _ecef_sql(lon_2, lat_2))
    chord_length = expr(
        f"sqrt({' + '.join(f'pow({first} - {second}, 2)' for first, second in coord_pairs)})"
    )
    vincenty_distance = expr(_vincenty_sql(lon_1, lat_1, lon_2, lat_2))
    return when(chord_length > SHORT_RANGE_METRES, vincenty_distance).otherwise(
        chord_to_surface_distance(chord_length)
    )


def _ecef_sql(longitude: str, latitude: str) -> tuple[str, str, str]:
    axis_ratio_squared = (1 - FLATTENING) ** 2
    # Longitudes 180 and -180 must map to exactly the same point, as must all longitudes at a pole.
    lon = f"radians(IF({longitude} = 180, -180, {longitude}))"
    lat = f"radians({latitude})"
    radius = f"({EQUATORIAL_RADIUS}D / sqrt(1 - {1 - axis_ratio_squared}D * pow(sin({lat}), 2)))"
    axis_distance = f"IF(abs({latitude}) = 90, 0, {radius} * cos({lat}))"
    return (
        f"{axis_distance} * cos({lon})",
        f"{axis_distance} * sin({lon})",
        f"{radius} * {axis_ratio_squared}D * sin({lat})",
    )


def _vincenty_sql(lon_1: str, lat_1: str, lon_2: str, lat_2: str) -> str:
    """Build SQL for Vincenty's inverse method (1975), using bisection so that nearly antipodal pairs converge.

    Solves for ``gap``, which is pi minus the longitude difference on the auxiliary sphere.
    """
    f = f"{FLATTENING}D"
    u_1, u_2 = (
        f"atan((1 - {f}) * tan(radians({latitude})))" for latitude in (lat_1, lat_2)
    )
    endpoint_fields = f"""
        sin({u_1}) AS sin_1, cos({u_1}) AS cos_1, sin({u_2}) AS sin_2, cos({u_2}) AS cos_2,
        radians(abs(180 - abs({lon_2} - {lon_1}))) AS gap"""

    def bind_sphere_terms(body: str) -> str:
        arc_fields = """
            hypot(ends.cos_2 * sin(gap), ends.cos_1 * ends.sin_2 + ends.sin_1 * ends.cos_2 * cos(gap)) AS sin,
            ends.sin_1 * ends.sin_2 - ends.cos_1 * ends.cos_2 * cos(gap) AS cos"""
        # The epsilon lower bounds keep both quotients finite and continuous for antipodal and equatorial pairs.
        sin_azimuth = "ends.cos_1 * ends.cos_2 * sin(gap) / hypot(arc.sin, 1e-12)"
        cos2_azimuth = f"greatest(1 - pow({sin_azimuth}, 2), 1e-30)"
        geodesic_fields = f"""
            {sin_azimuth} AS sin_azimuth, {cos2_azimuth} AS cos2_azimuth, atan2(arc.sin, arc.cos) AS angle,
            greatest(-1, least(1, arc.cos - 2 * ends.sin_1 * ends.sin_2 / {cos2_azimuth})) AS cos_middle"""
        return sql_let(
            "arc",
            f"struct({arc_fields})",
            sql_let("line", f"struct({geodesic_fields})", body),
        )

    cos_term = "arc.cos * (2 * pow(line.cos_middle, 2) - 1)"
    c = f"({f} / 16 * line.cos2_azimuth * (4 + {f} * (4 - 3 * line.cos2_azimuth)))"
    lon_correction = f"(1 - {c}) * {f} * line.sin_azimuth * (line.angle + {c} * arc.sin * (line.cos_middle + {c} * {cos_term}))"
    residual = bind_sphere_terms(f"ends.gap - {lon_correction} - gap")

    u_squared = f"(line.cos2_azimuth * {(EQUATORIAL_RADIUS / POLAR_RADIUS) ** 2 - 1}D)"
    a = f"(1 + {u_squared} / 16384 * (4096 + {u_squared} * (-768 + {u_squared} * (320 - 175 * {u_squared}))))"
    b = f"({u_squared} / 1024 * (256 + {u_squared} * (-128 + {u_squared} * (74 - 47 * {u_squared}))))"
    higher_order_term = f"{b} / 6 * line.cos_middle * (4 * pow(arc.sin, 2) - 3) * (4 * pow(line.cos_middle, 2) - 3)"
    length = f"{POLAR_RADIUS}D * {a} * (line.angle - {b} * arc.sin * (line.cos_middle + {b} / 4 * ({cos_term} - {higher_order_term})))"

    is_antipodal = (
        "ends.sin_1 * ends.sin_2 - ends.cos_1 * ends.cos_2 * cos(ends.gap) < -0.95"
    )
    step = sql_let(
        "miss", residual, f"IF({is_antipodal}, sign(miss) * ends.gap / pow(2, n), miss)"
    )
    iterations = f"sequence(1, IF({is_antipodal}, 80, 7))"
    solution = f"aggregate({iterations}, ends.gap, (gap, n) -> gap + {step}, gap -> {bind_sphere_terms(length)})"
    return sql_let("ends", f"struct({endpoint_fields})", solution)
