"""Languages of rare declarations and of web pages."""

from __future__ import annotations

from petreach.llm.language import document_languages, with_language

ENGLISH, GERMAN = "the cat and the dog went with that other thing", "der hund und die katze sind nicht schnell genug"


def test_rare_languages_of_large_tables_are_known(spark):
    rows = [(i, ENGLISH, "en", None) for i in range(9991)] + [(i, GERMAN, "de", None) for i in range(9991, 10_000)]
    found = with_language(spark.createDataFrame(rows, "doc_id long, text string, declared string, address string"))
    assert {(r.language, r.accepted, r["count"]) for r in found.groupBy("language", "accepted").count().collect()} == {("en", True, 9991), ("de", True, 9)}


def test_pages_are_told_by_markup_and_text(spark, tmp_path):
    documents = [(i, (ENGLISH, GERMAN)[i % 2], ("en", "de")[i % 2], "s") for i in range(20)]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    page = "<!DOCTYPE html><html class=a {}><script>var the = 'the other thing'</script><body><p>{}</p></body></html>"
    pages = [(0, "http://a.uk/x", page.format('lang="en-GB"', ENGLISH)), (1, "http://b.de/x", page.format("", GERMAN)), (2, None, page.format("lang=de", "")), (3, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = document_languages(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found if r.origin == "documents") == list(range(20))
    assert {r.page_id: (r.language, r.kept) for r in found if r.origin == "pages"} == {0: ("en", True), 1: ("de", True), 2: ("und", False), 3: ("und", False)}
