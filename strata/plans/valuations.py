"""What properties are worth, judged by what their neighbours sold for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.neighbors import nearest
from strata.sources.tables import read_table

#: Sold neighbours that an estimate is based on.
COMPARABLES = 5


def comparable_sales(records: DataFrame, k: int = COMPARABLES) -> DataFrame:
    """An estimate for every property from the ``k`` nearest sold ones of its type.

    Of repeated records the highest value of each number counts. Properties
    without coordinates or type are left out; one without comparables has an
    empty list and no estimate.
    """
    numbers = {"lat": "latitude", "lon": "longitude", "area": "squareFootage", "price": "lastSalePrice"}
    homes = (
        records.groupBy(F.col("id").alias("property_id"))
        .agg(F.min("propertyType").alias("property_type"), *[F.max(c).alias(name) for name, c in numbers.items()])
        .where("property_type IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL")
    )
    sold = homes.where("price > 0 AND area > 0").select(
        "property_type", "lat", "lon", F.col("property_id").alias("id"), (F.col("price") / F.col("area")).alias("value"))
    # One more than needed, since a sold property finds itself.
    near = nearest(homes, sold, k + 1, "property_type")
    others = F.slice(F.filter(F.coalesce("nearest", F.array()), lambda m: m["id"] != F.col("property_id")), 1, k)
    prices, count = F.array_sort("others.value"), F.size("others")
    middle = [F.get(prices, F.floor((count - odd) / 2).cast("int")) for odd in (1, 0)]
    return (
        homes.join(near, ["property_type", "lat", "lon"], "left")
        .withColumn("others", others)
        .withColumn("price_per_sqft", F.when(count > 0, (middle[0] + middle[1]) / 2))
        .select(
            "property_id", "property_type", F.col("others.id").alias("comparable_ids"),
            F.get("others.km", count - 1).alias("farthest_km"), "price_per_sqft",
            (F.col("price_per_sqft") * F.col("area")).alias("estimated_value"),
        )
    )


def property_comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate for every property of the table."""
    columns = ["id", "propertyType", "latitude", "longitude", "squareFootage", "lastSalePrice"]
    return comparable_sales(read_table(spark, data_dir, "property_records", columns))


PROPERTY_COMPARABLE_SALES_SQL = """
WITH homes AS (
  SELECT id, min(propertyType) AS kind, max(latitude) AS lat, max(longitude) AS lon, max(squareFootage) AS area, max(lastSalePrice) AS price
  FROM property_records GROUP BY id
  HAVING min(propertyType) IS NOT NULL AND max(latitude) IS NOT NULL AND max(longitude) IS NOT NULL),
near AS (
  SELECT h.id, s.id AS other, s.price / s.area AS rate,
    2 * 6371 * asin(least(1, sqrt(sin(radians(s.lat - h.lat) / 2) ** 2
      + cos(radians(h.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - h.lon) / 2) ** 2))) AS km
  FROM homes h JOIN homes s ON s.kind = h.kind AND s.id <> h.id AND s.price > 0 AND s.area > 0
  QUALIFY row_number() OVER (PARTITION BY h.id ORDER BY km, s.id) <= 5),
found AS (
  SELECT id, list(other ORDER BY km, other) AS others, max(km) AS farthest_km, median(rate) AS price_per_sqft FROM near GROUP BY id)
SELECT h.id AS property_id, kind AS property_type, coalesce(others, []) AS comparable_ids, farthest_km, price_per_sqft,
  price_per_sqft * area AS estimated_value
FROM homes h LEFT JOIN found USING (id)
"""
