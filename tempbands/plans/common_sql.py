"""SQL building blocks that state, independently of the DataFrame code, what the
band queries compute.  Tests run these statements in DuckDB over the same
Parquet tables and compare the results with the Spark queries.
"""

from __future__ import annotations

from tempbands.functions.bands import DEFAULT_BANDS, Bands


def band_case_sql(expr: str, bands: Bands = DEFAULT_BANDS) -> str:
    """CASE expression giving the right-closed band index of ``expr``."""
    parts = [f"WHEN {expr} IS NULL THEN NULL", f"WHEN isnan({expr}) THEN {bands.count - 1}"]
    parts += [f"WHEN {expr} <= {float(edge)!r} THEN {i}" for i, edge in enumerate(bands.edges)]
    return "CASE " + " ".join(parts) + f" ELSE {bands.count - 1} END"


STATION_LOCATION = "st.state || ' ' || st.name"


def fold_sql(expr: str) -> str:
    """Unicode NFC, single inner spaces, trimmed, upper case."""
    return f"upper(trim(regexp_replace(nfc_normalize({expr}), '\\s+', ' ', 'g')))"


def location_days_cte(
    readings_filter: str = "TRUE",
    readings_table: str = "readings",
    station_location: str = STATION_LOCATION,
) -> str:
    """Mean reading per exact location text and date text."""
    return f"""
location_days AS (
  SELECT {station_location} AS location, r.date AS date,
         count(*) AS readings, round(favg(r.obs_value), 10) AS mean_k
  FROM {readings_table} r JOIN stations st ON r.station_id = st.station_id
  WHERE st.state IS NOT NULL AND st.name IS NOT NULL AND ({readings_filter})
  GROUP BY 1, 2
)"""


def joined_rows_ctes(
    bands: Bands = DEFAULT_BANDS,
    sales_filter: str = "TRUE",
    readings_filter: str = "TRUE",
    sales_table: str = "daily_sales",
    readings_table: str = "readings",
    station_location: str = STATION_LOCATION,
    store_location: str = "so.location",
) -> str:
    """CTEs ``location_days``, ``joined`` (every joined row) and ``banded``
    (joined rows with a known band)."""
    return f"""{location_days_cte(readings_filter, readings_table, station_location)},
joined AS (
  SELECT s.store_id, {store_location} AS location, CAST(s.dept AS VARCHAR) AS dept,
         strftime(s.date, '%Y%m%d') AS date, s.sales, w.mean_k,
         w.mean_k * 9 / 5 - 459.67 AS temp_f
  FROM {sales_table} s JOIN stores so ON s.store_id = so.store
  JOIN location_days w ON w.location = {store_location} AND w.date = strftime(s.date, '%Y%m%d')
  WHERE {sales_filter}
),
with_band AS (
  SELECT *, {band_case_sql('temp_f', bands)} AS band_index FROM joined
),
banded AS (SELECT * FROM with_band WHERE band_index IS NOT NULL)"""


def band_stats_cte(keys: str = "location") -> str:
    """Per key, department and band: counts and exact totals, plus ALL rows."""
    sep = ", " if keys else ""
    return f"""
stats AS (
  SELECT {keys}{sep}dept, band_index, count(*) AS joined_rows, count(sales) AS sales_rows,
         sum(sales) AS total_sales
  FROM banded GROUP BY {keys}{sep}dept, band_index
  UNION ALL
  SELECT {keys}{sep}'ALL' AS dept, band_index, count(*), count(sales), sum(sales)
  FROM banded GROUP BY {keys}{sep}band_index
)"""


def pivot_select_sql(keys: str, bands: Bands = DEFAULT_BANDS, source: str = "stats") -> str:
    """Wide report: one column per band, the mean of that band or NULL."""
    cells = ",\n  ".join(
        f"max(CASE WHEN band_index = {i} THEN total_sales::DOUBLE / NULLIF(sales_rows, 0) END) AS {label}"
        for i, label in enumerate(bands.labels)
    )
    return f"SELECT {keys},\n  {cells}\nFROM {source} GROUP BY {keys}"


def band_report_sql(
    bands: Bands = DEFAULT_BANDS,
    sales_filter: str = "TRUE",
    readings_filter: str = "TRUE",
    sales_table: str = "daily_sales",
    readings_table: str = "readings",
    station_location: str = STATION_LOCATION,
    store_location: str = "so.location",
    prelude: str = "",
) -> str:
    """The wide band report per location and department, plus ALL rows.

    ``prelude`` adds CTEs (ending in a comma) that the other arguments may
    name as tables.
    """
    ctes = joined_rows_ctes(
        bands, sales_filter, readings_filter, sales_table, readings_table, station_location, store_location
    )
    return f"WITH {prelude}{ctes},{band_stats_cte()}\n{pivot_select_sql('location, dept', bands)}"
