"""Food tally jobs: clean the hand-entered counts, check them and total them per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning
from ..session import work_dir
from ..sources.sinks import write_parquet
from ..sources.tables import read_table

# Date cleaning in DuckDB terms: ISO, month name, month-first dots, day-first dots.
_DATE_SQL = """
coalesce(
  CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(t AS DATE) END,
  CASE WHEN regexp_matches(t, '^[A-Za-z]+\\s+[0-9]{1,2},\\s*[0-9]{4}$') THEN
    try_cast(printf('%04d-%02d-%02d',
      cast(regexp_extract(t, '([0-9]{4})$', 1) AS INT),
      CASE lower(regexp_extract(t, '^([A-Za-z]+)', 1))
        WHEN 'jan' THEN 1 WHEN 'january' THEN 1 WHEN 'feb' THEN 2 WHEN 'february' THEN 2
        WHEN 'mar' THEN 3 WHEN 'march' THEN 3 WHEN 'apr' THEN 4 WHEN 'april' THEN 4
        WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'june' THEN 6 WHEN 'jul' THEN 7 WHEN 'july' THEN 7
        WHEN 'aug' THEN 8 WHEN 'august' THEN 8 WHEN 'sep' THEN 9 WHEN 'september' THEN 9
        WHEN 'oct' THEN 10 WHEN 'october' THEN 10 WHEN 'nov' THEN 11 WHEN 'november' THEN 11
        WHEN 'dec' THEN 12 WHEN 'december' THEN 12 END,
      cast(regexp_extract(t, '\\s([0-9]{1,2}),', 1) AS INT)) AS DATE) END,
  CASE WHEN regexp_matches(t, '^[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4}$') THEN
    try_cast(printf('%04d-%02d-%02d', cast(split_part(t, '.', 3) AS INT),
      cast(split_part(t, '.', 1) AS INT), cast(split_part(t, '.', 2) AS INT)) AS DATE) END,
  CASE WHEN regexp_matches(t, '^[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4}$') THEN
    try_cast(printf('%04d-%02d-%02d', cast(split_part(t, '.', 3) AS INT),
      cast(split_part(t, '.', 2) AS INT), cast(split_part(t, '.', 1) AS INT)) AS DATE) END)
"""

CLEAN_FOOD_COUNTS_SQL = f"""
WITH src AS (
  SELECT entry_id, regexp_replace(date_text, '^\\s+|\\s+$', '', 'g') AS t, food_item,
         CASE n_items WHEN 'eighty' THEN '80' WHEN 'five' THEN '5' ELSE n_items END AS n_text
  FROM food_counts)
SELECT entry_id,
       {_DATE_SQL} AS sale_date,
       CASE food_item WHEN 'Applle' THEN 'Apple' WHEN 'Aubergine' THEN 'Eggplant' ELSE food_item END AS food_item,
       CASE WHEN regexp_matches(regexp_replace(n_text, '^\\s+|\\s+$', '', 'g'),
                                '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN try_cast(regexp_replace(n_text, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS n_items
FROM src
"""

FOOD_ITEM_TOTALS_SQL = f"""
WITH clean AS ({CLEAN_FOOD_COUNTS_SQL})
SELECT food_item, coalesce(sum(n_items), 0)::DOUBLE AS total, count(*)::BIGINT AS n_rows
FROM clean WHERE sale_date IS NOT NULL AND food_item IS NOT NULL
GROUP BY food_item
"""


def clean_food_counts(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw tallies, write the typed table and its checks, return the table.

    Output columns: entry_id, sale_date, food_item, n_items.
    """
    out_dir = out_dir or work_dir(spark, "clean_food_counts")
    clean = cleaning.clean_food_tallies(read_table(spark, sf_dir, "food_counts"))
    written = write_parquet(clean, f"{out_dir}/food_counts_clean")
    write_parquet(cleaning.food_checks(written), f"{out_dir}/food_counts_checks")
    return written


def food_item_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total the cleaned counts per exact food item over rows with a valid date.

    Output columns: food_item, total, n_rows.
    """
    clean = cleaning.clean_food_tallies(read_table(spark, sf_dir, "food_counts"))
    return cleaning.total_by_item(clean)
