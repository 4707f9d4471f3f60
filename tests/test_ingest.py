import datetime as dt
import os

import pyarrow as pa
import pytest
from tally.sources.sqldump import _earlier, sql_dump_columns, sql_dump_rows, statements


def test_sql_dump_parsing(spark, scratch):
    # A made-up dump for the test: quoted commas, doubled quotes, NULL, '' and a bad integer.
    dump = (
        "CREATE TABLE people (\n  id INTEGER,\n  name VARCHAR(50),\n  joined TIMESTAMP,\n  score NUMERIC(5,2)\n);\n"
        "INSERT INTO people VALUES (1, 'Ann, the first', '2024-01-02 03:04:05.000006', 1.50);\n"
        "INSERT INTO people VALUES (2, 'O''Brien; Jr);', NULL, '');\n"
        "INSERT INTO people VALUES (x7, '', '2024-01-02 03:04:05.000000', NULL);\n"
    )
    path = f"{scratch}/dump.sql"
    with open(path, "w") as fh:
        fh.write(dump)
    dump = statements(spark, path)
    cols = [(r.position, r.column, r.type) for r in sql_dump_columns(dump).orderBy("position").collect()]
    assert cols == [(1, "id", "bigint"), (2, "name", "string"), (3, "joined", "timestamp"), (4, "score", "string")]
    rows = sorted(sql_dump_rows(dump, "people").collect(), key=lambda r: (r.id is None, r.id))
    assert (rows[0].id, rows[0].name, rows[0].joined, rows[0].score) == (1, "Ann, the first", dt.datetime(2024, 1, 2, 3, 4, 5, 6), "1.50")
    assert (rows[1].name, rows[1].joined, rows[1].score) == ("O'Brien; Jr);", None, None)
    assert (rows[2].id, rows[2].name) == (None, None)


def test_sql_dump_with_breaks_in_text(spark, scratch):
    # Made-up dumps for the test: semicolons and line breaks in text, spaces after the end of a
    # statement, several statements on a line, read in blocks that start inside a text.
    texts = [f"row {i};\r\nINSERT INTO notes VALUES (0, ''no'');\nit''s; " * (i % 4) + f"end {i}" for i in range(200)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for end in ("\n", "\r\n", " \n", ""):
        create = f"CREATE TABLE notes ({end or chr(10)}  id INTEGER,{end or chr(10)}  note TEXT{end or chr(10)});{end}"
        inserts = [f"INSERT INTO notes VALUES ({i}, '{t}');{end}" for i, t in enumerate(texts)]
        with open(f"{scratch}/notes.sql", "w", newline="") as fh:
            fh.write(create + "".join(inserts))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
        try:
            dump = statements(spark, f"{scratch}/notes.sql")
            assert [(r.column, r.type) for r in sql_dump_columns(dump).orderBy("position").collect()] == [("id", "bigint"), ("note", "string")]
            got = {r.id: r.note for r in sql_dump_rows(dump, "notes").collect()}
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert got == {i: t.replace("''", "'") for i, t in enumerate(texts)}


# Made-up dumps for the tests, all with the same two rows of table notes.
NOTES = "CREATE TABLE notes (\n  id INTEGER,\n  note TEXT\n);\n"
ODD_DUMPS = {
    "blank lines and a comment": NOTES + "\n\n  \nINSERT INTO notes VALUES (1, 'a;b');\n\nINSERT INTO notes VALUES (NULL, '');\n-- end",
    "empty statements": NOTES + ";;\n ; INSERT INTO notes VALUES (1, 'a;b');;INSERT INTO notes VALUES (NULL, NULL)",
    "rows of other tables": NOTES + "INSERT INTO notes VALUES (1, 'a;b');\ninsert into notes values (x, '');\nINSERT INTO old_notes VALUES (3, 'c');\n",
    "cut off after a semicolon in a text": NOTES + "INSERT INTO notes VALUES (1, 'a;b');INSERT INTO notes VALUES (NULL, '');INSERT INTO notes VALUES (3, 'c);",
}


@pytest.mark.parametrize("name", ODD_DUMPS)
def test_odd_sql_dumps(spark, scratch, name):
    with open(f"{scratch}/odd.sql", "w") as fh:
        fh.write(ODD_DUMPS[name])
    rows = sql_dump_rows(statements(spark, f"{scratch}/odd.sql"), "notes").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, "a;b"), (None, None)]


def test_dump_blocks_are_counted_batch_by_batch():
    batches = [([7, 7], [1, 2]), ([], []), ([7, 8, 8], [4, 0, 3]), ([8], [5])]
    typed = [(pa.array(b, pa.int64()), pa.array(v, pa.int64())) for b, v in batches]
    got = [(r["total"], r["last"]) for out in _earlier(iter(typed)) for r in out.to_pylist()]
    assert got == [(0, 0), (1, 1), (3, 2), (0, 0), (0, 0), (3, 3)]
