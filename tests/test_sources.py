"""Reading a CSV landing root: dialect, routing, month tags and null tokens."""

from staylake.plans import staging
from staylake.sources.landing import read_landing

HEADER = ",".join(f"c{i}" for i in range(1, 23))


def _line(lid, price, name="Host", avail="t"):
    fields = [lid, "1", "2020-01-01", "7", name, "3/7/2015", "f", "Area", "Area", "Flat", "Entire", "2", price, avail, "10", "3", "90", "9", "9", "9", "9", "9"]
    return ",".join(fields)


def test_landing_root_is_routed_and_typed(spark, scratch):
    data = scratch / "data"
    data.mkdir()
    (data / "05_2020.csv").write_text(
        "\n".join([HEADER, _line("1", "50.5"), _line("2", "\"$1,200.00\""), _line("3", "\\N", name='"Smith, ""Jo"""')]) + "\n"
    )
    (data / "06_2020.csv").write_text("\n".join([HEADER, _line("4", "10", name='"two\nlines"'), _line("", "NUL")]) + "\n")
    (data / "05_2020.csv.tmp").write_text("junk\n")
    (data / "NSW_LGA_CODE.csv").write_text("code,name\n10010,Alpha\n10020,NULL\n")
    (data / "NSW_LGA_SUBURB.csv").write_text("lga,suburb\nALPHA,NORTH\n")
    (data / "notes.txt").write_text("not a source\n")
    raw = read_landing(spark, str(scratch))
    staged = {r["listing_id"]: r for r in staging.stage_listings(raw.listings).collect()}
    assert set(staged) == {"1", "3", "4", None}
    assert staged["1"]["price"] == 51 and staged["1"]["month_year"] == "05_2020"
    assert staged["3"]["price"] is None and staged["3"]["host_name"] == 'Smith, "Jo"'
    assert staged["4"]["host_name"] == "two\nlines" and staged["4"]["month_year"] == "06_2020"
    bad = staging.quarantine_listing_rows(raw.listings).collect()
    assert [(r["listing_id"], r["reason"], r["raw_value"]) for r in bad] == [("2", "price", "$1,200.00")]
    codes = sorted(map(tuple, staging.stage_lga_codes(raw.codes).collect()))
    assert codes == [("10010", "Alpha"), ("10020", None)]
    paths = sorted(r["path"] for r in raw.manifest.collect())
    assert "data/05_2020.csv.tmp" in paths and "data/notes.txt" in paths


def test_paths_are_relative_to_any_form_of_root(spark, scratch, monkeypatch):
    from staylake.sources.landing import landing_manifest, read_listing_csv

    (scratch / "land" / "data").mkdir(parents=True)
    line = ",".join(str(i) for i in range(22))
    (scratch / "land" / "data" / "05_2020.csv").write_text(f"{line}\n{line}\n")
    monkeypatch.chdir(scratch)
    for root in (f"{scratch}/land", f"file:{scratch}/land", f"file://{scratch}/land/"):
        assert [r["source_file"] for r in read_listing_csv(spark, root).collect()] == ["data/05_2020.csv"]
        assert [r["path"] for r in landing_manifest(spark, root).collect()] == ["data/05_2020.csv"]
    (scratch / "land" / "data" / "06_2020.csv").write_text(f"{line}\n{line}\n")
    assert {r["source_file"] for r in read_listing_csv(spark, root).collect()} == {"data/05_2020.csv", "data/06_2020.csv"}
