"""Global order and connected components for large, skewed link tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidemark.session import materialize


def with_previous(df: DataFrame, order: Sequence[str], carry: Sequence[str], name: str = "previous") -> DataFrame:
    """Give each row the ``carry`` columns of the row before it in ``order``, as a struct.

    ``order`` should be a total order. The rows are range-partitioned on all of
    it, so rows that agree on the first columns are still spread over tasks, and each
    task pairs its sorted rows as it writes them, without a second shuffle. The
    last row of each partition, one small row per partition, is broadcast to
    serve the first row of the next. The very first row gets null.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
    carried = F.struct(*carry)
    inside_type = sorted_rows.select(carried.alias("_inside")).schema["_inside"].dataType
    schema = StructType([*sorted_rows.schema, StructField("_inside", inside_type, nullable=True)])

    def shift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if batch.num_rows:
                own = pa.StructArray.from_arrays([batch.column(c) for c in carry], names=list(carry))
                last = pa.nulls(1, own.type) if last is None else last
                inside = pa.concat_arrays([last, own[:-1]])
                last = own[-1:]
                yield pa.RecordBatch.from_arrays([*batch.columns, inside], names=[*batch.schema.names, "_inside"])

    ordered = materialize(sorted_rows.mapInArrow(shift, schema), "ordered")
    last = ordered.groupBy("_part").agg(F.max_by(carried, F.struct(*order)).alias("_last"))
    before = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_before"))
    return (ordered.join(F.broadcast(before), "_part", "left")
            .withColumn(name, F.coalesce("_inside", "_before"))
            .drop("_part", "_inside", "_before"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (``a``, ``b``), as ``node``, ``component``.

    Each pass hooks every node to its smallest neighbour, follows these hooks to their
    roots and contracts the links to links between roots, so most links are read once.
    Two passes at least halve the nodes that still have links. Only one flag per step
    reaches the driver.
    """
    ends = lambda a, b: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    between = lambda df, a, b: materialize(df.select(ends(a, b).alias("l")).select("l.a", "l.b").where("a < b").distinct(), "links")
    links = between(links, "a", "b")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        roots = _roots(links)
        labels = materialize(labels.join(roots.withColumnRenamed("node", "component"), "component", "left")
                             .select("node", F.coalesce("root", "component").alias("component")), "labels")
        of = lambda end: roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        links = between(links.join(of("a"), "a").join(of("b"), "b"), "root_a", "root_b")
    return labels


def _roots(links: DataFrame) -> DataFrame:
    """Where each ``node`` ends when every node follows its smallest neighbour, as ``root``."""
    both = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
                                          F.struct(F.col("b").alias("node"), F.col("a").alias("near")))).alias("l")).select("l.*")
    roots = materialize(both.groupBy("node").agg(F.min("near").alias("near"))
                        .select("node", F.least("node", "near").alias("root"), F.lit(True).alias("moved")), "hooks")
    while roots.agg(F.max("moved")).first()[0]:
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        roots = materialize(roots.join(above, "root").select("node", F.col("above").alias("root"), (F.col("above") < F.col("root")).alias("moved")), "hooks")
    return roots.drop("moved")
