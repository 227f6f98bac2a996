"""Parse names and labels into their component fields."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def parse_person_name(full_name: str) -> dict[str, Column]:
    """Return the first two space-separated fields of a trimmed string as ``name`` and ``surname``, empty if missing.

    Only the ASCII space is trimmed and used as a delimiter, so a title is parsed as the name and a double space
    yields an empty surname.
    """
    return {
        "name": expr(f"split_part(trim({full_name}), ' ', 1)"),
        "surname": expr(f"split_part(trim({full_name}), ' ', 2)"),
    }


def parse_car_label(label: str) -> dict[str, Column]:
    """Parse a label like ``Brand Model, color`` into ``brand``, ``model`` and ``color``.

    Nothing is trimmed: model and color keep their leading space. The model is null unless the first space comes
    before the first comma. Without a space the whole label is the brand, and without a comma it is the color.
    """
    space_pos = f"instr({label}, ' ')"
    comma_pos = f"instr({label}, ',')"
    return {
        "brand": expr(f"substring_index({label}, ' ', 1)"),
        "model": expr(
            f"IF(0 < {space_pos} AND {space_pos} < {comma_pos}, substr({label}, {space_pos}, {comma_pos} - {space_pos}), NULL)"
        ),
        "color": expr(f"substr({label}, {comma_pos} + 1)"),
    }
