"""CSV deliveries keep every value, whatever the order of columns and files."""

import os

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

from sevpanel.sources.delivery import read_delivery, write_delivery

SCHEMA = StructType().add("lvl", StringType()).add("n", IntegerType()).add("share", DoubleType())


def test_texts_and_numbers_come_back(spark, scratch_dir):
    texts = ["None", "", None, " D1 ", 'a "quoted", one', "two\nlines", "two\r\nlines", "é ü 東", '"', ",", "\t", "lvl,n,share", "\\", "\\N", "null", "#x"]
    rows = [(t, i if i % 3 else None, [0.1, 1e-300, None, -2.5e17, 1 / 3][i % 5]) for i, t in enumerate(texts)]
    path = write_delivery(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{scratch_dir}/csv")
    assert sorted(map(tuple, read_delivery(spark, path, SCHEMA).collect()), key=str) == sorted(rows, key=str)


def test_columns_go_by_their_names(spark, scratch_dir):
    """Two made-up files with other column orders, one with a column nobody asked for."""
    os.mkdir(f"{scratch_dir}/d")
    for name, text in {"a.csv": "share,lvl,n\n0.5,D1,1\n", "b.csv": 'n,extra,"lvl"\n2,x,None\n3,y,\n'}.items():
        with open(f"{scratch_dir}/d/{name}", "w") as out:
            out.write(text)
    rows = sorted(map(tuple, read_delivery(spark, f"{scratch_dir}/d", SCHEMA).collect()), key=str)
    assert rows == sorted([("D1", 1, 0.5), ("None", 2, None), (None, 3, None)], key=str)


def test_deliveries_are_compressed(spark, scratch_dir):
    path = write_delivery(spark.createDataFrame([("D1", 1, 0.5)] * 5000, SCHEMA).coalesce(1), f"{scratch_dir}/csv")
    assert sum(os.path.getsize(f"{path}/{name}") for name in os.listdir(path)) < 5000
