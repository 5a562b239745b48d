"""Ad hoc SQL queries over named DataFrames."""

from pyspark.sql import DataFrame, SparkSession

SALES_TREND = """
SELECT market_id, fiscal_year, year_start, units_sold,
       round(avg(units_sold) OVER last_three) AS ma3_units,
       round(avg(units_sold) OVER last_five) AS ma5_units,
       units_sold - previous AS yoy_delta,
       round(try_divide(units_sold - previous, previous) * 100, 2) AS yoy_pct
FROM (
    SELECT *, lag(units_sold) OVER (PARTITION BY market_id ORDER BY year_start) AS previous
    FROM sales
)
WINDOW last_three AS (PARTITION BY market_id ORDER BY year_start ROWS 2 PRECEDING),
       last_five AS (PARTITION BY market_id ORDER BY year_start ROWS 4 PRECEDING)
"""


def run_sql(spark: SparkSession, sql: str, /, **tables: DataFrame) -> DataFrame:
    """Run a Spark SQL query, exposing each keyword argument as a table.

    Tables are bound as query-scoped CTEs, so the session's views are left unchanged.
    """
    query = sql.strip().removesuffix(";")
    if not tables:
        return spark.sql(query)
    format_args = {f"table{i}": df for i, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"`{name}` AS (TABLE {{{placeholder}}})"
        for name, placeholder in zip(tables, format_args)
    )
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **format_args)
