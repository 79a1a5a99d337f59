import gzip

from amity.llm import warc

# pages made up for the test: repeated, empty, null and odd ones
PAGES = [(1, "http://a.example/", "<p>one</p>"), (2, "http://b.example/x y", "<p>one</p>"),
         (3, None, None), (4, "http://c.example/", ""), (5, "http://d.example/\r\nWARC-Type: x", "é\r\n\r\nWARC/1.1\r\n"),
         (6, "http://e.example/", "<p>one</p>"), (None, "http://f.example/", "only here"), (7, "", "x" * 300_000)]


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    written = warc.write_archives(pages, str(tmp_path / "drafts"))
    archives = warc.normalise(written, warc.repeated_payloads(written), str(tmp_path / "members"))
    rows = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert len(rows) == len(PAGES)
    kept = {}
    for page_id, _, html in sorted(PAGES, key=lambda p: p[0] or 0):
        kept[html or ""] = page_id
    for page_id, _, html in PAGES:
        row, payload = rows[page_id], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), warc.digest(payload))
        if kept[html or ""] == page_id:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", kept[html or ""], None)
    assert rows[2].url == "http://b.example/x%20y" and rows[3].url is None


def test_every_record_is_a_member_and_the_file_one_valid_archive(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1)
    written = warc.write_archives(pages, str(tmp_path / "drafts"))
    archive = warc.normalise(written, folder=str(tmp_path / "members")).first()
    assert archive.n_records == len(PAGES)
    with gzip.open(archive.archive) as whole, gzip.open(written.first().archive) as draft:
        assert whole.read() == draft.read()
    middle = list(warc.read_members(archive.archive, 3, 5))
    assert [h["WARC-Record-ID"] for h, _ in middle] == ["<urn:page:4>", "<urn:page:5>"]


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    written = warc.write_archives(pages, str(tmp_path / "drafts"))
    archives = warc.normalise(written, warc.repeated_payloads(written), str(tmp_path / "members"))
    assert warc.read_archives(archives).count() == 0
