"""The object table of a folder of files."""

import os

from docweave.plans import ingest


def test_files_of_a_folder(spark, workspace):
    files = {"a b#1.pdf": b"%PDF-1.7 x", "deep/er/Ø.x.PDF": b"%PDF-", "empty.pdf": b"", "fake.pdf": b"text", "notes.txt": b"%PDF-", "copy.pdf": b"%PDF-1.7 x"}
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{workspace}/in/{name}"), exist_ok=True)
        with open(f"{workspace}/in/{name}", "wb") as f:
            f.write(content)
    rows = ingest.register_folder(spark, f"{workspace}/in", workspace)
    assert {(r.uri.split("/in/")[1], r.patent_id, r.size, r.status) for r in rows.collect()} == {
        ("a b#1.pdf", "a b#1", 10, "ok"), ("deep/er/Ø.x.PDF", "Ø.x", 5, "ok"), ("empty.pdf", "empty", 0, "empty"),
        ("fake.pdf", "fake", 4, "not_pdf"), ("copy.pdf", "copy", 10, "ok")}
    (tables,) = os.listdir(f"{workspace}/folder_objects")
    stored = spark.read.parquet(f"{workspace}/folder_objects/{tables}/status=ok").collect()
    assert sorted(bytes(r.content) for r in stored) == sorted(c for n, c in files.items() if n != "notes.txt" and c.startswith(b"%PDF-"))
