"""Test per-host removal of boilerplate lines."""

from pyspark.sql.functions import col

from matchledger.llm.lines import remove_boilerplate_lines
from matchledger.llm.urls import url_host
from tests.llm.corpus import assert_extra_columns_unchanged, with_clashing_columns
from tests.support.compare import assert_same_rows, collect_rows

SCHEMA = "doc_id long, source string, text string"


def run_boilerplate_removal(spark, rows, host=None, **thresholds):
    docs = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    return remove_boilerplate_lines(
        docs, col("source") if host is None else host, **thresholds
    )


def test_removes_line_only_on_hosts_where_it_exceeds_max_ratio(spark):
    rows = [
        (1, "a", "menu\none\n\nhalf\n  menu\r"),
        (2, "a", "two\n\nmenu\nhalf"),
        (3, "a", "menu"),
        (4, "a", "own\nown\nown\n"),
        *((n, "b", text) for n, text in enumerate(["menu", "menu", "five", "six"], 5)),
        (9, "small", "menu"),
    ]
    result = run_boilerplate_removal(spark, rows, max_ratio=0.5, min_pages=2)
    expected = [(1, "one\n\nhalf", 5, 2), (2, "two\n\nhalf", 4, 1), (3, "", 1, 1)]
    expected += [
        (4, "own\nown\nown\n", 4, 0),
        *((n, text, 1, 0) for n, _, text in rows[4:]),
    ]
    assert_same_rows(
        result.select("doc_id", "text", "n_lines", "n_removed_lines"), expected
    )
    assert_extra_columns_unchanged(result, ["n_lines"])


def test_removes_line_repeated_on_most_pages_of_small_host(spark):
    cases = {
        (2, 2): True,
        (2, 3): True,
        (3, 3): True,
        (4, 4): True,
        (4, 7): True,
        (5, 20): True,
    }
    cases |= {(1, 1): False, (1, 2): False, (2, 4): False, (4, 8): False}
    rows, expected = [], []
    for (n_footer_pages, n_pages), should_remove in cases.items():
        for page in range(n_pages):
            text = f"own {page}\nfooter" if page < n_footer_pages else f"own {page}"
            expected.append((len(rows), f"own {page}" if should_remove else text))
            rows.append((len(rows), f"{n_footer_pages} of {n_pages}", text))
    assert_same_rows(
        run_boilerplate_removal(spark, rows).select("doc_id", "text"), expected
    )


def test_nulls_and_duplicate_rows_count_as_pages(spark):
    rows = [
        (1, None, "nav\na"),
        (1, None, "b\nnav"),
        (None, None, "nav"),
        (2, None, None),
    ]
    rows += [(3, "a", "nav\nc")] * 2 + [
        (3, "a", "nav\nd"),
        (4, "a", ""),
        (1, "b", "nav\na"),
    ]
    result = run_boilerplate_removal(spark, rows, max_ratio=0.5, min_pages=2).select(
        "doc_id", "text", "n_lines"
    )
    expected = [(1, "a", 2), (1, "b", 2), (None, "", 1), (2, None, 0)]
    expected += [(3, "c", 2)] * 2 + [(3, "d", 2), (4, "", 1), (1, "nav\na", 2)]
    assert_same_rows(result, expected)


def test_handles_url_hosts_and_very_long_pages(spark):
    boilerplate = [f"shared {n}" for n in range(30_000)]
    rows = [
        (
            n,
            f"https://Site.example/{n}",
            "\n".join([*boilerplate[:n], f"own {n}", *boilerplate[n:]]),
        )
        for n in range(5)
    ]
    result = run_boilerplate_removal(spark, rows, url_host("source")).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert_same_rows(result, [(n, f"own {n}", 30_000) for n in range(5)])


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(run_boilerplate_removal(spark, [])) == []
