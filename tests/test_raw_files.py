"""Stores kept as files: awkward names, unreadable files and a manifest for names that are no file names."""

import json
import os

from viewtide.sources.raw_files import read_raw_files


def test_every_file_is_found_with_its_key(spark, tmp_path):
    store = tmp_path / "store"
    keys = [".hidden.json", "_under.json", "AC/DC.json", "a:b?c*d[e]%20.json", "é漢.json", "plain.gz", "deep/er/and/deeper.txt"]
    for key in keys:
        path = store / "p.one" / "raw" / key
        os.makedirs(path.parent, exist_ok=True)
        path.write_bytes(f"body of {key}".encode())
        os.utime(path, (1_700_000_000, 1_700_000_000))
    (store / "p.one" / "broken").write_bytes(b"\xff\xfe")
    found = read_raw_files(spark, str(store)).collect()
    assert sorted((r.project, r.key, r.body) for r in found if r.key != "broken") == sorted(("p.one", f"raw/{k}", f"body of {k}") for k in keys)
    assert [r.body for r in found if r.key == "broken"] == [None]
    assert {str(r.modified_at) for r in found if r.key != "broken"} == {"2023-11-14 22:13:20"}

    long_key = f"raw/{'é' * 200}.json"
    os.makedirs(store / "_manifest")
    (store / "_manifest" / "names.json").write_text(json.dumps({"path": "long/1", "project": "p.two", "key": long_key}) + "\n")
    os.makedirs(store / "long")
    (store / "long" / "1").write_text("long")
    again = read_raw_files(spark, str(store))
    assert again.count() == len(keys) + 2
    assert [tuple(r) for r in again.where("project = 'p.two'").select("key", "body").collect()] == [(long_key, "long")]


def test_empty_store(spark, tmp_path):
    assert read_raw_files(spark, str(tmp_path)).count() == 0
