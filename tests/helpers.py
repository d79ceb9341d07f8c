"""Small hand-built tables written as Parquet into a fresh folder, as the jobs expect."""

import tempfile

SHOP_SCHEMAS = {
    "shop_customers": "customer_id string, customer_name string, email string, registration_date string, customer_type string",
    "shop_products": "product_id string, product_name string, category string, subcategory string, cost_price double",
    "shop_orders": "order_id string, customer_id string, order_date string, status string, region_code string",
    "order_lines": "item_id string, order_id string, product_id string, quantity int, unit_price double, discount_percent double",
}
FLAT_SCHEMA = (
    "row_id long, order_id string, order_date string, ship_date string, ship_mode string, customer_id string, "
    "customer_name string, segment string, country string, city string, state string, postal_code string, "
    "region string, product_id string, category string, sub_category string, product_name string, "
    "sales double, quantity int, discount double, profit double"
)
MASTER_SCHEMA = "customer_id long, name string, email string, city string, status string, updated_at date"


def write_tables(spark, tables: dict) -> str:
    """``tables``: name -> (rows, schema).  Returns the folder holding ``<name>.parquet``."""
    folder = tempfile.mkdtemp(prefix="tillroll-fixture-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def shop(spark, customers=(), products=(), orders=(), lines=()) -> str:
    data = {"shop_customers": customers, "shop_products": products, "shop_orders": orders, "order_lines": lines}
    return write_tables(spark, {k: (list(v), SHOP_SCHEMAS[k]) for k, v in data.items()})


def customer(cid, name="Ann Example", reg="2025-01-10", kind="REGULAR", email=None):
    # Made-up customer names and addresses for the tests.
    return (cid, name, email or f"{cid.lower()}@example.com", reg, kind)


def product(pid, name="Widget", category="Toys", cost=1.0):
    return (pid, name, category, "Sub", cost)


def order(oid, cid, when="2025-01-10 10:00:00", status="DELIVERED", region="EU-NORTH"):
    return (oid, cid, when, status, region)


def line(iid, oid, pid, qty=1, price=10.0, disc=0.0):
    return (iid, oid, pid, qty, price, disc)


def flat_row(row_id, order_id="O-1", customer_id="C-1", name="Ann", segment="Consumer", region="West",
             category="Technology", sales=100.0, profit=10.0, discount=0.0, quantity=1,
             order_date="1/5/2024", ship_date="1/9/2024", product_name="Phone", ship_mode="First Class"):
    return (row_id, order_id, order_date, ship_date, ship_mode, customer_id, name, segment, "Norland", "Town",
            "State", "10000", region, "P-1", category, "Phones", product_name, sales, quantity, discount, profit)
