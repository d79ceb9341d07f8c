"""CSV dialects and named tables: quoted fields survive a round trip, tables are replaced."""

import tempfile

from helpers import FLAT_SCHEMA, flat_row, write_tables

from tillroll.plans import sales_customers
from tillroll.plans.exports import flat_sales_schema
from tillroll.sources.files import scan_csv_text, scan_csv_typed, sink_csv


def test_quoted_multiline_latin1_round_trip(spark):
    # Made-up product names with a comma, doubled quotes, a line break and Latin-1 letters.
    rows = [
        flat_row(1, product_name='Chair, "Deluxe" 24"'),
        flat_row(2, product_name="Lamp\nwith shade", name="Zoë Façade"),
        flat_row(3, product_name=None, category=""),
    ]
    df = spark.createDataFrame(rows, FLAT_SCHEMA)
    out = tempfile.mkdtemp(prefix="tillroll-csv-") + "/sales"
    sink_csv(df, out, encoding="ISO-8859-1")
    back = scan_csv_typed(spark, out, flat_sales_schema(), encoding="ISO-8859-1")
    got = {r.row_id: (r.product_name, r.customer_name, r.category) for r in back.collect()}
    assert got == {
        1: ('Chair, "Deluxe" 24"', "Ann", "Technology"),
        2: ("Lamp\nwith shade", "Zoë Façade", "Technology"),
        3: (None, "Ann", None),
    }
    text = scan_csv_text(spark, out, encoding="ISO-8859-1")
    assert text.count() == 3 and dict(text.dtypes)["sales"] == "string"


def test_normalised_tables_are_saved_and_replaced(spark):
    d = write_tables(spark, {"flat_sales": ([flat_row(1), flat_row(2, customer_id="C-2")], FLAT_SCHEMA)})
    counts = {r.table_name: r.row_count for r in sales_customers.flat_sales_normalize(spark, d, prefix="t_").collect()}
    assert counts == {"flat_sales": 2, "customers": 2, "products": 1, "lines": 2}
    assert spark.table("t_customers").count() == 2
    d2 = write_tables(spark, {"flat_sales": ([flat_row(1)], FLAT_SCHEMA)})
    sales_customers.flat_sales_normalize(spark, d2, prefix="t_")
    assert spark.table("t_customers").count() == 1 and spark.table("t_lines").count() == 1
