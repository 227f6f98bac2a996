"""Brute-force reference implementations for verifying the distributed spatial and payroll computations."""

import json
import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

# The WGS84 ellipsoid.
RADIUS = 6_378_137.0
FLATTENING = 1 / 298.257223563


def geodesic_lengths(lon_1, lat_1, lon_2, lat_2) -> np.ndarray:
    """Compute WGS84 distances from the geodesic integrals, using numerical quadrature instead of series expansion."""
    u_1, u_2 = (
        np.arctan((1 - FLATTENING) * np.tan(np.radians(latitude)))
        for latitude in (lat_1, lat_2)
    )
    lon = delta_lon = np.radians(
        np.minimum(np.abs(lon_2 - lon_1), 360 - np.abs(lon_2 - lon_1))
    )
    for _ in range(8):
        east = np.cos(u_2) * np.sin(lon)
        north = np.cos(u_1) * np.sin(u_2) - np.sin(u_1) * np.cos(u_2) * np.cos(lon)
        arc = np.arctan2(
            np.hypot(east, north),
            np.sin(u_1) * np.sin(u_2) + np.cos(u_1) * np.cos(u_2) * np.cos(lon),
        )
        heading = np.arctan2(east, north)
        start = np.arctan2(np.sin(u_1), np.cos(heading) * np.cos(u_1))
        lon_shift, lengths = _geodesic_integrals(
            np.sin(heading) * np.cos(u_1), start, arc
        )
        lon = delta_lon + lon_shift
    near_antipodal = lengths > 17e6
    lengths[near_antipodal] = _lengths_by_azimuth_bisection(
        u_1[near_antipodal], u_2[near_antipodal], delta_lon[near_antipodal]
    )
    return lengths


def _lengths_by_azimuth_bisection(u_1, u_2, delta_lon):
    """Compute geodesic lengths by bisecting on the initial azimuth.

    Each geodesic starts at the endpoint closer to a pole, reflected into the southern hemisphere.
    """
    u_start, u_end = np.where(np.abs(u_1) >= np.abs(u_2), [u_1, u_2], [u_2, u_1])
    u = np.array([-np.abs(u_start), -np.sign(u_start) * u_end])
    heading = np.full_like(delta_lon, np.pi / 2)
    for step in range(2, 54):
        sin_azimuth = np.sin(heading) * np.cos(u[0])
        northward = np.cos(heading) * np.cos(u[0])
        sigma = np.arctan2(
            np.sin(u),
            [
                northward,
                np.sqrt(northward**2 + (np.cos(u[1]) ** 2 - np.cos(u[0]) ** 2)),
            ],
        )
        lon = np.arctan2(sin_azimuth * np.sin(sigma), np.cos(sigma))
        lon_shift, lengths = _geodesic_integrals(
            sin_azimuth, sigma[0], sigma[1] - sigma[0]
        )
        heading += np.sign(delta_lon - (lon[1] - lon[0] - lon_shift)) * np.pi / 2**step
    return lengths


def _geodesic_integrals(sin_azimuth, start, arc):
    """Return the longitude correction (sphere minus ellipsoid) and geodesic length for an auxiliary-sphere arc."""
    nodes, weights = np.polynomial.legendre.leggauss(12)
    sigma = start + arc * (nodes[:, None] + 1) / 2
    scale = np.sqrt(
        1 + ((1 - FLATTENING) ** -2 - 1) * (1 - sin_azimuth**2) * np.sin(sigma) ** 2
    )
    lon_shift = (
        FLATTENING
        * sin_azimuth
        * arc
        / 2
        * (weights @ ((2 - FLATTENING) / (1 + (1 - FLATTENING) * scale)))
    )
    return lon_shift, RADIUS * (1 - FLATTENING) * arc / 2 * (weights @ scale)


def components_of(edges) -> set[frozenset]:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def site_distances(sites) -> np.ndarray:
    """Return the distance matrix of (name, type, lon, lat) sites, with infinity across types and on the diagonal."""
    _, types, lon, lat = (np.array(column) for column in zip(*sites))
    first, second = np.nonzero(np.triu(types[:, None] == types, 1))
    distances = np.full((len(sites), len(sites)), np.inf)
    # Always measure from west to east, so the same two points give exactly the same distance.
    first, second = np.where(
        lon[first] <= lon[second], [first, second], [second, first]
    )
    distances[first, second] = geodesic_lengths(
        lon[first], lat[first], lon[second], lat[second]
    )
    return np.minimum(distances, distances.T)


def polygon_contains(rings, lon: float, lat: float) -> bool:
    """Test whether a point is inside a polygon by casting a ray north (even-odd rule), in exact arithmetic."""
    x, y, inside = Fraction(lon), Fraction(lat), False
    for ring in rings or []:
        for edge in pairwise(ring):
            (x1, y1), (x2, y2) = sorted((Fraction(a), Fraction(b)) for a, b in edge)
            if x1 == x == x2 and y1 <= y <= y2:
                return False
            if x1 <= x <= x2 and x1 != x2:
                intersection_y = y1 + (y2 - y1) * (x - x1) / (x2 - x1)
                if intersection_y == y:
                    return False
                inside ^= intersection_y > y and x < x2
    return inside


@dataclass
class ReferencePayroll:
    """An in-memory model that applies the payroll rules to requests sequentially."""

    staff: dict = field(default_factory=dict)
    projects: dict = field(default_factory=dict)
    logs: dict = field(default_factory=lambda: defaultdict(list))
    history: list = field(default_factory=list)
    rejected_calls: list = field(default_factory=list)
    moments: dict = field(default_factory=lambda: defaultdict(list))

    def change_staff(self, change_id, changed_at, employee_id, name, rate):
        self.moments[employee_id].append((changed_at, 0, change_id))
        if max(self.moments[employee_id]) == (changed_at, 0, change_id):
            self.staff[employee_id] = (name, rate)
        self.history.append((None, None, employee_id, rate, changed_at.date()))

    def call(self, call_id, called_at, kind, argument):
        if kind == "close_project":
            return self._close(called_at, (argument or "").lower())
        try:
            updates = (
                self._indexation(argument)
                if kind == "index_rates"
                else _parse_percentages(argument)
            )
        except (TypeError, ValueError, AttributeError):
            return self.rejected_calls.append(call_id)
        for element_no, employee_id, percent, min_rate in updates:
            if employee_id in self.staff:
                name, rate = self.staff[employee_id]
                rate = (
                    None
                    if None in (rate, percent)
                    else _to_int(max(rate * (1 + percent / 100), min_rate))
                )
                self.staff[employee_id] = (name, rate)
                self.moments[employee_id].append((called_at, 1, call_id))
                self.history.append(
                    (call_id, element_no, employee_id, rate, called_at.date())
                )

    def submit(self, entry_id, submitted_at, employee_id, project_id, work_date, hours):
        if self.projects.get(project_id, (None, None))[1] is False or (
            hours is not None and not 1 <= hours <= 24
        ):
            return
        needs_review = (hours or 0) > 16 or not 0 <= (
            submitted_at.date() - (work_date or submitted_at.date())
        ).days <= 7
        self.logs[project_id].append(
            (employee_id, project_id, work_date, hours, needs_review, False)
        )

    def _indexation(self, argument):
        percent = Fraction(re.fullmatch("[+-]?[0-9]+", argument).group())
        rates = [rate for _, rate in self.staff.values() if rate is not None]
        below_avg = {
            key
            for key, (_, rate) in self.staff.items()
            if rate is not None and rate * len(rates) < sum(rates)
        }
        return [
            (None, key, percent + 2 * (key in below_avg), -math.inf)
            for key in self.staff
        ]

    def _close(self, called_at, project_id):
        estimate, is_active = self.projects.get(project_id, (None, False))
        if is_active is False:
            return
        self.projects[project_id] = (estimate, False)
        logs = self.logs[project_id]
        hours = [log[3] for log in logs if log[3] is not None]
        employee_ids = {log[0] for log in logs} - {None}
        if estimate is not None and hours and employee_ids:
            bonus = min(16, 3 * (estimate - sum(hours)) // (4 * len(employee_ids)))
            logs += [
                (log[0], project_id, called_at.date(), bonus, False, False)
                for log in logs
                if bonus > 0
            ]


def _parse_percentages(argument):
    items = json.loads(argument, parse_float=str, parse_int=str)
    if not isinstance(items, list):
        raise ValueError(argument)
    updates = []
    for element_no, item in enumerate(items):
        employee_id = item.get("employee_id")
        percent = item.get("rate_change")
        if employee_id is not None:
            employee_id = re.fullmatch(
                "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", employee_id.lower()
            ).group()
        updates.append(
            (
                element_no,
                employee_id,
                None if percent is None else Fraction(str(percent)),
                500,
            )
        )
    return updates


def _to_int(value):
    rounded = int(abs(value) + Fraction(1, 2)) * (1 if value >= 0 else -1)
    return rounded if -(2**31) <= rounded < 2**31 else None
