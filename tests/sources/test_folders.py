import pytest

from plumbline.sources.folders import Folder


def test_names_are_filtered_by_glob_and_sorted(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "with space"))
    assert folder.names() == folder.names("exact") == []
    for name in ("b, 电.parquet", "a.parquet", "other"):
        (folder / name).create()
    assert folder.names("*.parquet") == ["a.parquet", "b, 电.parquet"]


def test_publish_does_not_overwrite_existing_directory(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    first_stage = folder.new_stage()
    second_stage = folder.new_stage()
    (first_stage / "first").create()
    (second_stage / "second").create()
    first_stage.publish_as(folder / "final")
    with pytest.raises(OSError):
        second_stage.publish_as(folder / "final")
    assert (folder / "final").names() == ["first"]
