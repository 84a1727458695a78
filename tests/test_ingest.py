"""Upload loading against a plain CSV parse of the same bodies."""

import csv
import io
import uuid

from dimforge.functions.columns import SALE_COLUMNS
from dimforge.plans.ingest import load_uploads
from dimforge.sources.storage import scratch_path
from dimforge.sources.tables import read_upload_files


def brute_force(files):
    """Rows the loader must produce, parsed with the csv module."""
    by_batch = {}
    for f in files:
        by_batch.setdefault(f.batch_id, []).append(f)
    loaded = []
    for batch_id, group in by_batch.items():
        parsed, ok = [], True
        for f in group:
            records = list(csv.reader(io.StringIO(f.body, newline="")))
            records = [r for r in records if r]
            if not records or records[0] != list(SALE_COLUMNS) or any(len(r) != 50 for r in records[1:]):
                ok = False
            parsed.append((f, records[1:]))
        if ok:
            arrival = min(f.arrived_at for f in group)
            for f, recs in parsed:
                for i, rec in enumerate(recs, start=1):
                    loaded.append(((arrival, batch_id, f.load_order, i), f.file_id, i, rec))
    loaded.sort(key=lambda x: x[0])
    return [(fid, i, n, rec) for n, (_, fid, i, rec) in enumerate(loaded, start=1)]


def test_loader_matches_plain_csv_parse(spark, sf001):
    files = read_upload_files(spark, sf001)
    target = scratch_path(spark, "tests", "uploads", uuid.uuid4().hex)
    loaded, rejected = load_uploads(spark, files, target)
    expected = brute_force(files.collect())
    got = loaded.orderBy("source_row_id").collect()
    assert len(got) == len(expected)
    for row, (fid, rec_no, sid, rec) in zip(got, expected):
        assert (row.file_id, row.record_no, row.source_row_id) == (fid, rec_no, sid)
        # csv gives '' for both empty forms; Spark keeps unquoted empties as NULL.
        assert [row[c] or "" for c in SALE_COLUMNS] == rec
    assert rejected.count() > 0


def test_quoted_newline_and_html_batch(spark):
    header = ",".join(SALE_COLUMNS)
    good_fields = ['"line1\nline2"'] + [""] * 48 + ['""']
    # Made-up upload bodies for the test: one good file, one HTML page.
    good = header + "\r\n" + ",".join(good_fields) + "\r\n"
    html = "<html><body>not an export</body></html>\n"
    files = spark.createDataFrame(
        [
            (1, 1, "sales_export.csv", 0, "2025-04-01 00:00:00", good),
            (2, 2, "sales_export.csv", 0, "2025-04-02 00:00:00", good),
            (3, 2, "sales_export (1).csv", 1, "2025-04-02 00:01:00", html),
        ],
        "file_id long, batch_id long, file_name string, load_order int, arrived_at string, body string",
    ).selectExpr("file_id", "batch_id", "file_name", "load_order",
                 "cast(arrived_at as timestamp_ntz) as arrived_at", "body")
    target = scratch_path(spark, "tests", "uploads", uuid.uuid4().hex)
    loaded, rejected = load_uploads(spark, files, target)
    rows = loaded.collect()
    assert len(rows) == 1
    assert rows[0].id == "line1\nline2" and rows[0].customer_first_name is None
    assert rows[0].supplier_country == ""
    assert {r.file_id for r in rejected.collect()} == {2, 3}


def test_each_batch_is_loaded_once_and_row_numbers_go_on(spark, sf0001):
    files = read_upload_files(spark, sf0001)
    target = scratch_path(spark, "tests", "uploads", uuid.uuid4().hex)
    first_batches = files.where("batch_id <= 1")
    first, _ = load_uploads(spark, first_batches, target)
    n = first.count()
    loaded, _ = load_uploads(spark, files, target)
    assert loaded.where(f"source_row_id <= {n}").exceptAll(first).count() == 0
    ids = [r.source_row_id for r in loaded.select("source_row_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    again, _ = load_uploads(spark, files, target)
    assert again.count() == len(ids)
