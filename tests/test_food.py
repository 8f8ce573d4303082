import datetime as dt

from conftest import check_against_sql

from fieldwork.operators import cleaning
from fieldwork.plans import food


def golden(spark):
    rows = [
        (1, "2023-01-15", "Applle", "200"),
        (2, "Feb 3, 2023", "Aubergine", "400.0"),
        (3, "30.02.2023", "Eggplant", "eighty"),
        (4, "Feb 4, 2023", "Apple", "five"),
    ]
    return spark.createDataFrame(rows, "entry_id long, date_text string, food_item string, n_items string")


def test_golden_cleaning(spark):
    clean = cleaning.clean_food_tallies(golden(spark)).orderBy("entry_id").collect()
    assert [r.sale_date for r in clean] == [dt.date(2023, 1, 15), dt.date(2023, 2, 3), None, dt.date(2023, 2, 4)]
    assert [r.food_item for r in clean] == ["Apple", "Eggplant", "Eggplant", "Apple"]
    assert [r.n_items for r in clean] == [200.0, 400.0, 80.0, 5.0]


def test_golden_totals(spark):
    out = {r.food_item: r.total for r in cleaning.total_by_item(cleaning.clean_food_tallies(golden(spark))).collect()}
    assert out == {"Apple": 205.0, "Eggplant": 400.0}


def test_golden_checks(spark):
    checks = {r.check_name: (r.violations, r.passed) for r in cleaning.food_checks(cleaning.clean_food_tallies(golden(spark))).collect()}
    assert checks == {"sale_date_not_null": (1, False), "food_item_alphabetic": (0, True), "n_items_non_negative": (0, True)}


def test_date_formats(spark):
    texts = ["03.02.2024", "13.02.2024", "30.02.2024", " 2024-07-30 ", "february 29, 2024", "JAN 5, 2024", "yesterday", "", None, "2024-13-05"]
    df = spark.createDataFrame([(i, t, "x", "1") for i, t in enumerate(texts)], "entry_id long, date_text string, food_item string, n_items string")
    got = [r.sale_date for r in cleaning.clean_food_tallies(df).orderBy("entry_id").collect()]
    assert got == [dt.date(2024, 3, 2), dt.date(2024, 2, 13), None, dt.date(2024, 7, 30), dt.date(2024, 2, 29), dt.date(2024, 1, 5), None, None, None, None]


def test_numbers(spark):
    texts = ["400.0", " 226 ", "1e2", "-9", "482 kg", "", None, "three", "+.5", "1d"]
    df = spark.createDataFrame([(i, "2024-01-01", "x", t) for i, t in enumerate(texts)], "entry_id long, date_text string, food_item string, n_items string")
    got = [r.n_items for r in cleaning.clean_food_tallies(df).orderBy("entry_id").collect()]
    assert got == [400.0, 226.0, 100.0, -9.0, None, None, None, None, 0.5, None]


def test_clean_matches_oracle(spark, sf_dir, duck):
    check_against_sql(food.clean_food_counts(spark, sf_dir), duck, food.CLEAN_FOOD_COUNTS_SQL)


def test_totals_match_oracle(spark, sf_dir, duck):
    check_against_sql(food.food_item_totals(spark, sf_dir), duck, food.FOOD_ITEM_TOTALS_SQL)


def test_totals_on_odd_rows(spark, odd_dir):
    from conftest import duck_for

    check_against_sql(food.food_item_totals(spark, odd_dir), duck_for(odd_dir), food.FOOD_ITEM_TOTALS_SQL)
