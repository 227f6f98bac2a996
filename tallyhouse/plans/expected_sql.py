"""DuckDB expressions shared by the ``expected_sql`` modules."""


def ratio(numerator: str, denominator: str, precision: int = 18) -> str:
    """Build SQL for a ratio rounded to two places. Uses integer arithmetic, as DuckDB divides decimals as floats."""
    dividend = f"CAST(CAST({numerator} AS DECIMAL(34, 2)) * 100 AS HUGEINT)"
    divisor = f"nullif(CAST(CAST({denominator} AS DECIMAL(34, 2)) * 100 AS HUGEINT), 0)"
    hundredths = f"sign({dividend}) * sign({divisor}) * ((200 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    return (
        f"CAST(CAST({hundredths} AS DECIMAL(30, 0)) * 0.01 AS DECIMAL({precision}, 2))"
    )


def mean(amount: str, precision: int = 18) -> str:
    return ratio(f"sum({amount})", f"count({amount})", precision)


def verdict(left: str, right: str) -> str:
    return f"""CASE WHEN {left} IS NULL OR {right} IS NULL THEN NULL
                    WHEN {left} < {right} THEN 'Less' WHEN {left} > {right} THEN 'Greater' ELSE 'Equal' END"""


def control_totals_sql(scale: int, **outputs: tuple[str, str]) -> str:
    """Build the control totals query. ``outputs`` maps each output name to its query and the column to sum."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS output_name, count(*) AS row_count,
                   CAST(sum({column}) AS DECIMAL(28, {scale})) AS control_total FROM ({query})"""
        for name, (query, column) in outputs.items()
    )
