"""Reading landed CSV files into records, and ingesting them."""

from __future__ import annotations

import os


def _write(folder: str, name: str, data: bytes) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_whole_csv_files_keep_every_field_and_blank_record(spark):
    from postline.sources.landed_csv import split_csv_files

    # Made-up files: a quoted comma, quote and CRLF, a quote inside a plain field, a blank line, 13 fields.
    content = b'h0,h1\r\n1,"a, ""q""\r\nb"\r\n\r\n x"y ,\\\r\n' + b",".join(b"%d" % i for i in range(13))
    files = spark.createDataFrame([("a.csv", content), ("b.csv", b""), ("c.csv", None)], "file_name string, content binary")
    got = [(r.file_name, r.record_no, r.fields) for r in split_csv_files(files).orderBy("record_no").collect()]
    assert got == [
        ("a.csv", 0, ["h0", "h1"]),
        ("a.csv", 1, ["1", 'a, "q"\nb']),
        ("a.csv", 2, []),
        ("a.csv", 3, [' x"y ', "\\"]),
        ("a.csv", 4, [str(i) for i in range(13)]),
    ]
