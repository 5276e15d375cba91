"""Archives and large files read from storage by path; all contents are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from tildeflow.jobs import deliveries

PRODUCTS = b"Ingredient~Trade_Name~Applicant~Strength~Appl_No~Product_No~TE_Code~Approval_Date~RLD~Type\nI~T~A~1MG~1~1~~~Yes~RX\n"


@pytest.mark.parametrize("mark", [b"", "\ufeff".encode()])
def test_lines_of_a_file_in_many_blocks(spark, tmp_path, mark):
    """Blocks of 50 bytes end inside line breaks, characters and long lines."""
    draw = random.Random(7)
    parts = ["a", "é", "漢字", " ", "\t", "x" * 70, "~", "\x1c", " "]
    text = "".join("".join(draw.choices(parts, k=draw.randint(0, 6))) + draw.choice(["\n", "\r\n", "\r"]) for _ in range(400))
    content = mark + text.encode() + b"\x80bad\xe2\x82\nlast \xff"
    (tmp_path / "patent.txt").write_bytes(content)
    lines = re.split("\r\n|\r|\n", content.decode("utf-8", errors="replace"))
    expected = [(n, line.strip()) for n, line in enumerate(lines, 1) if line.strip()]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50b")
    try:
        rows = deliveries.load_large_file(spark, str(tmp_path / "patent.txt"), "patent", str(tmp_path / "store")).collect()
        assert spark.read.text(str(tmp_path / "patent.txt")).select("_metadata.file_block_start").distinct().count() > 20
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r.line_number, r.data) for r in rows) == expected
    assert {(r.source_file, r.source_hash, r.role) for r in rows} == {("patent.txt", hashlib.md5(content).hexdigest(), "patent")}
