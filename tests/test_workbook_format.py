import pytest

from tests.test_udfs_nested import _xlsx
from tidewater.sources import workbook_format


@pytest.fixture
def folder(spark, tmp_path):
    workbook_format.register(spark)
    book = _xlsx([[("s", 0), ("s", 1)], [], [("s", 2), 7], [("s", 2), 7.5]])
    for name in ("a.xlsx", "b.xlsx", "notes.txt"):
        (tmp_path / name).write_bytes(book)
    return tmp_path


def test_one_partition_per_group_of_files(spark, folder):
    size = (folder / "a.xlsx").stat().st_size
    reader = spark.read.format("workbook").schema("Col2 long, source_file string, Col1 string, sheet_row int")
    for group_bytes, partitions in ((size, 2), (2 * size, 1)):
        df = reader.option("groupBytes", group_bytes).load(f"{folder}/*.xlsx")
        assert df.rdd.getNumPartitions() == partitions
        rows = sorted((r for r in df.collect() if r["source_file"].endswith("a.xlsx")), key=lambda r: r["sheet_row"])
        assert [(r["Col2"], r["Col1"]) for r in rows] == [(7, "rich text"), (None, "rich text")]
        assert df.count() == 4


def test_broken_files_are_named(spark, folder):
    content = (folder / "a.xlsx").read_bytes()
    (folder / "cut.xlsx").write_bytes(content[:200])
    reader = spark.read.format("workbook")
    rows = reader.schema("source_file string, Col1 string, problem string").load(f"file:{folder}/*.xlsx").where("problem is not null").collect()
    assert [(r["source_file"], r["Col1"], r["problem"]) for r in rows] == [(str(folder / "cut.xlsx"), None, "unreadable: BadZipFile")]
    with pytest.raises(Exception, match="cut.xlsx: unreadable"):
        reader.schema("Col1 string").load(f"{folder}/*.xlsx").collect()
    missing = reader.schema("problem string").option("sheet", "Missing").load(f"{folder}/a.xlsx").collect()
    assert [r["problem"] for r in missing] == ["no such sheet"]
    with pytest.raises(Exception, match="declare the columns"):
        spark.read.format("workbook").load(f"{folder}/a.xlsx").collect()
