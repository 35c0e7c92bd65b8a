"""Write a few made-up deliveries to ``landing``, where ``sales_job.json`` looks for them."""

import json
from pathlib import Path


def make_receipt_json(customer_id: str, purchase_timestamp: str, *items: dict) -> str:
    return json.dumps(
        {
            "customer_id": customer_id,
            "basket": items,
            "date_of_purchase": purchase_timestamp,
        }
    )


TEA = {"product_id": "P201", "price": 240}
BISCUITS = {"product_id": "P202", "price": "95"}
SAMPLE_FILES = {
    "transactions/d=2023-03-01/receipts.json": [
        make_receipt_json("C101", "2023-03-01 20:14:07.120000", TEA, BISCUITS),
        make_receipt_json("C102", "2023-03-02 08:31:55.004100", TEA),
    ],
    "transactions/d=2023-03-02/receipts.json": [
        make_receipt_json(
            "C101", "2023-03-03 09:02:41.730000", {**BISCUITS, "quantity": 2}
        ),
        "till offline",
    ],
    "customers/customers.csv": ["customer_id,loyalty_score", "C101,7", "C102,gold"],
    "products/products.csv": [
        "product_id,product_description,product_category",
        'P201,"green tea, 40 bags",pantry',
        "P202,oat biscuits,pantry",
    ],
}

if __name__ == "__main__":
    for name, lines in SAMPLE_FILES.items():
        path = Path("landing", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("x", encoding="utf-8") as file:
            file.writelines(f"{line}\n" for line in lines)
