"""CSV export reading, row numbering and hashed draws, checked against hand-written files and Python."""

import hashlib
import os

from pyspark.sql import functions as F

from lexiscope.operators.numbering import number_rows
from lexiscope.operators.sampling import hash_sample, hash_split
from lexiscope.functions.hashing import md5_bucket
from lexiscope.plans.moderation import load_speech_export_csv, read_export_csv

# Made-up export lines: a doubled quote, a line break inside a field, NA, an empty field, padding.
EXPORT_A = (
    'tweet_text,speech\n'
    '"He said ""no"" twice",offensive\n'
    '"first line\nsecond line",Regular\n'
    'NA,hateful\n'
    '"",NA\n'
    '"  padded  ", regular \n'
)
EXPORT_B = 'tweet_text,speech\nonly row,hateful\n'


def test_export_csv_fields_and_positions(spark, scratch):
    os.makedirs(f"{scratch}/csv", exist_ok=True)
    with open(f"{scratch}/csv/a.csv", "w") as f:
        f.write(EXPORT_A)
    with open(f"{scratch}/csv/b.csv", "w") as f:
        f.write(EXPORT_B)
    rows = read_export_csv(spark, f"{scratch}/csv").orderBy("export_file", "line_no").collect()
    assert [(r.export_file, r.line_no, r.tweet_text, r.speech) for r in rows] == [
        ("a.csv", 1, 'He said "no" twice', "offensive"),
        ("a.csv", 2, "first line\nsecond line", "Regular"),
        ("a.csv", 3, None, "hateful"),
        ("a.csv", 4, "", None),
        ("a.csv", 5, "  padded  ", " regular "),
        ("b.csv", 1, "only row", "hateful"),
    ]


def test_row_numbers_do_not_depend_on_layout(spark):
    rows = [(f"f{i % 3}", i * 7 % 1000) for i in range(3000)]
    df = spark.createDataFrame(rows, "file string, line long")
    want = {(f, line): k + 1 for k, (f, line) in enumerate(sorted(rows))}
    for layout in (df, df.repartition(7), df.repartition(3, "line").sortWithinPartitions(F.desc("line"))):
        got = {(r.file, r.line): r.row_id for r in number_rows(layout, ("file",), "line", block_size=97).collect()}
        assert got == want


def test_hashed_split_and_sample_match_python_md5(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 501)], "post_id long")
    got = {r.post_id: r.split for r in df.select("post_id", hash_split("post_id", seed="2").alias("split")).collect()}
    for pid, split in got.items():
        bucket = int(hashlib.md5(f"2:{pid}".encode()).hexdigest()[:8], 16) % 100
        assert split == ("train" if bucket < 70 else "test")
    folds = {r.post_id: r.f for r in df.select("post_id", md5_bucket("123", F.col("post_id"), 10).alias("f")).collect()}
    assert all(f == int(hashlib.md5(f"123:{p}".encode()).hexdigest()[:8], 16) % 10 for p, f in folds.items())
    sample = {r.post_id for r in hash_sample(df.repartition(5), "post_id", 20, seed="sample").collect()}
    want = sorted(range(1, 501), key=lambda p: hashlib.md5(f"sample:{p}".encode()).hexdigest())[:20]
    assert sample == set(want)


def test_export_folders_named_like_numbers_keep_their_order(spark, scratch):
    for name in ("9", "10", "09"):
        os.makedirs(f"{scratch}/csv/export_file={name}")
        with open(f"{scratch}/csv/export_file={name}/part.csv", "w") as f:
            f.write(f"tweet_text,speech\nfrom {name},regular\n")
    rows = load_speech_export_csv(spark, f"{scratch}/csv").orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["from 09", "from 10", "from 9"]
