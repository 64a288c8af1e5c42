"""The small shop: orders served one after another from a limited stock."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import work_path
from strata.sources.sinks import read_written, write_table, write_tables
from strata.sources.tables import read_table

LINE = "order_id long, product_id long, quantity int, price decimal(10,2), stock int"


def place_orders(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every order line with its product's price and ``reason``: null if it is
    accepted, else why it is refused as a whole.

    What a line finds in stock depends on all earlier orders of its product, so
    a product's lines are read in order by one task, which keeps only a counter.
    Lines that fail for other reasons never get there.
    """
    def serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whether each line's quantity is in stock. Lines arrive by product and
        order; the state is one product's stock, whatever the number of lines."""
        product = order = None
        left = taken = 0
        for batch in batches:
            served = []
            for p, o, quantity, stock in zip(*[batch.column(c).to_pylist() for c in ("product_id", "order_id", "quantity", "stock")], strict=True):
                if p != product:
                    product, order, left, taken = p, o, stock, 0
                elif o != order:  # lines of one order don't reduce the stock for each other
                    order, left, taken = o, left - taken, 0
                served.append(quantity <= left)
                taken += quantity * served[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(served, pa.bool_())], names=[*batch.schema.names, "served"])

    known = inventory.select("product_id", "price", "stock", F.lit(True).alias("known"))
    reason = (F.when(F.col("known").isNull(), "unknown_product")
              .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity")
              .when(F.col("price").isNull(), "no_price")
              .when(F.col("stock").isNull(), "no_stock_count"))
    columns = ["order_id", "product_id", "quantity", "price", "stock"]
    checked = lines.join(known, "product_id", "left").select(*columns, reason.alias("reason"))
    ordered = (checked.where(F.col("reason").isNull()).select(*columns)
               .repartition("product_id").sortWithinPartitions("product_id", "order_id"))
    served = ordered.mapInArrow(serve, f"{LINE}, served boolean")
    served = served.select(*columns, F.when(~F.col("served"), "insufficient_stock").alias("reason"))
    return served.unionByName(checked.where(F.col("reason").isNotNull())).drop("stock")


def shop_order_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None, low: int = 10) -> DataFrame:
    """Place all orders and total each. Receipts, refused lines, the stock left
    and the products with fewer than ``low`` left are written beside."""
    inventory = read_table(spark, data_dir, "shop_inventory")
    root = (out_dir or work_path(spark, "shop")).rstrip("/")
    placed = read_written(spark, write_table(place_orders(read_table(spark, data_dir, "shop_order_lines"), inventory), f"{root}/order_line"))
    accepted = placed.where(F.col("reason").isNull())
    amount = F.sum(F.col("price") * F.col("quantity")).cast("decimal(25,2)")
    sold = accepted.groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    left = inventory.join(sold, "product_id", "left").select(
        "product_id", "name", (F.col("stock") - F.coalesce("sold", F.lit(0))).alias("stock_left"))
    write_tables({
        "receipt": accepted.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("quantity"), amount.alias("amount")),
        "refused_line": placed.where(F.col("reason").isNotNull()),
        "stock_left": left,
        "low_stock": left.where(F.col("stock_left") < low),
    }, root)
    fine = F.col("reason").isNull()
    return placed.groupBy("order_id").agg(
        F.count_if(fine).alias("accepted_lines"), F.count_if(~fine).alias("rejected_lines"),
        F.coalesce(F.sum(F.when(fine, F.col("quantity"))), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum(F.when(fine, F.col("price") * F.col("quantity"))), F.lit(0)).cast("decimal(25,2)").alias("order_total"))
