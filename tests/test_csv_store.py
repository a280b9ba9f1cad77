"""Test CSV ingestion into the store against hand-calculated values. The malformed lines are synthetic."""

import pytest

from tests.support import collect_sorted
from tillbook.jobs.csv_store import load_csv_folders, reconcile_csv_layers

FILES = {
    "customers/a.csv": [
        "customer_id,name,city,city_tier,signup_date,acquisition_source",
        "K1,Asha,Port,1,2023-11-05,Ad",
    ],
    "products/a.csv": ["product_id,product_name,category,price", "X1,Soap,NULL,12.00"],
    "products/b.csv": [
        "price,product_id,product_name,category",
        "10.00,X1,Soap,Bath",
        "99.00,X1,Soap,Bath",
    ],
    "orders/a.csv": [
        "order_id,customer_id,product_id,order_date,quantity,payment_method",
        "R1,K1,X1,2024-01-03,1,COD",
        "R2,K1,X1,2024-01-03,1,cod",
        "R3,K9,X1,2024-01-04,2,COD",
        'R4,K1,X1,2024-01-04,2,"COD',
    ],
    "orders/b.csv": [
        "order_id,customer_id,product_id,order_date,quantity,payment_method,returned,rating",
        "R1,K1,X1,2024-02-01,3,UPI,1,5",
        "R5,K1,X1,2024-02-01,4,UPI,1,5",
        "R6,K1,X1,2024-02-01,5,UPI,,5",
        "R7,K1,X1,2024-02-01,x,UPI,0,5",
        "R8,K1,X1,,6,UPI,0,5",
    ],
}


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("csv")
    for name, lines in FILES.items():
        (base_dir / name).parent.mkdir(exist_ok=True)
        (base_dir / name).write_text("\n".join(lines))
    return str(base_dir)


def test_every_line_is_loaded_or_quarantined_after_rerun(spark, csv_dir, tmp_path):
    load_csv_folders(spark, csv_dir, str(tmp_path))
    assert collect_sorted(load_csv_folders(spark, csv_dir, str(tmp_path))) == [
        ("customers", 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, None),
        ("orders", 9, 3, 1, 2, 1, 1, 1, 2, 2, 3, 60.0),
        ("products", 3, 1, 0, 1, 0, 0, 1, 0, 0, 0, None),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "orders")).filter(
        "file_name = 'orders/a.csv'"
    )
    assert collect_sorted(quarantined_df.select("reason", "line")) == [
        ("malformed", FILES["orders/a.csv"][4]),
        ("orphan", None),
    ]
    assert len(list((tmp_path / "reports").glob("*/_SUCCESS"))) == 10


def test_csv_layers_fully_reconcile(spark, csv_dir):
    assert collect_sorted(reconcile_csv_layers(spark, csv_dir)) == [
        ("2024-01", 2, 20.0, 4.0, 1, 24.0, 1, 12.0, 2, 36.0, True),
        ("2024-02", 1, 40.0, 8.0, 2, 96.0, 0, 0.0, 3, 144.0, True),
        ("unknown", 0, 0.0, 0.0, 1, 72.0, 0, 0.0, 1, 72.0, True),
    ]
