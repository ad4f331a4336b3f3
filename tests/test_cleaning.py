"""Cleaning rules on hand-written rows, including odd ones."""

from __future__ import annotations

from repolens.operators import cleaning
from tests.rows import raw_rows


def _by_src(df):
    return {r["src_row"]: r for r in df.collect()}


def test_first_row_wins_even_with_other_domain(spark):
    raw = raw_rows(spark, [{"full_name": "a/x", "domain": "Go"}, {"full_name": "a/x", "domain": "Rust"}])
    out = cleaning.clean_listing(raw).collect()
    assert [(r.src_row, r.domain) for r in out] == [(1, "Go")]


def test_invalid_first_copy_removes_the_repository(spark):
    raw = raw_rows(spark, [{"full_name": "a/x", "stars": None}, {"full_name": "a/x", "stars": "5"}])
    assert cleaning.clean_listing(raw).count() == 0
    reasons = {r.src_row: r.reason for r in cleaning.rejected_rows(raw).collect()}
    assert reasons == {1: "missing_required", 2: "duplicate"}


def test_keys_are_exact_and_null_names_form_one_group(spark):
    raw = raw_rows(spark, [{"full_name": "Owner/repo"}, {"full_name": "owner/repo "}, {"full_name": "owner/repo"},
                           {"full_name": None}, {"full_name": None}])
    kept = cleaning.dedup_keep_first(raw)
    assert sorted(r.src_row for r in kept.collect()) == [1, 2, 3, 4]


def test_missing_tokens_become_null_but_other_text_stays(spark):
    # A repository literally named "nan" reads as missing, as the source format defines.
    raw = raw_rows(spark, [{"full_name": "a/1", "repo_name": "nan"}, {"full_name": "a/2", "repo_name": "nan2"},
                           {"full_name": "a/3", "description": "N/A"}])
    out = _by_src(cleaning.clean_listing(raw))
    assert set(out) == {2, 3}
    assert out[3].description is None


def test_counts_are_lenient(spark):
    stars = ["abc", "12.9", "-0.5", "-5", None, " 42", "1.5e3", "1,234", "~5k"]
    raw = raw_rows(spark, [{"full_name": f"a/{i}", "stars": s} for i, s in enumerate(stars)])
    out = {r.full_name: r.stars for r in cleaning.clean_listing(raw).collect()}
    assert out == {"a/0": 0, "a/1": 12, "a/2": 0, "a/5": 42, "a/6": 1500, "a/7": 0, "a/8": 0}


def test_negative_forks_drop_other_negative_counts_stay(spark):
    raw = raw_rows(spark, [{"full_name": "a/1", "forks": "-1"}, {"full_name": "a/2", "watchers": "-3",
                                                                 "open_issues": "-2", "size_kb": "-1"}])
    out = cleaning.clean_listing(raw).collect()
    assert [(r.full_name, r.watchers, r.open_issues, r.size_kb) for r in out] == [("a/2", -3, -2, -1)]


def test_defaults_then_trimming(spark):
    raw = raw_rows(spark, [
        {"full_name": "a/1", "language": None, "license": None, "topics": None},
        {"full_name": "a/2", "language": " ", "domain": "　DevOps ", "owner_type": "\tUser\n"},
        {"full_name": "a/3", "language": "\tGo\t"},
    ])
    out = {r.full_name: r for r in cleaning.clean_listing(raw).collect()}
    assert (out["a/1"].language, out["a/1"].license, out["a/1"].topics) == ("Unknown", "No License", "")
    assert (out["a/2"].language, out["a/2"].domain, out["a/2"].owner_type) == ("", "DevOps", "User")
    assert out["a/3"].language == "Go"


def test_flags(spark):
    vals = ["TRUE", "yes", None, "1", " True", "false", "0"]
    raw = raw_rows(spark, [{"full_name": f"a/{i}", "has_wiki": v} for i, v in enumerate(vals)])
    out = {r.full_name: r.has_wiki for r in cleaning.clean_listing(raw).collect()}
    assert [out[f"a/{i}"] for i in range(len(vals))] == [True, False, False, True, False, False, False]


def test_audit_counts_add_up(spark):
    raw = raw_rows(spark, [{"full_name": "a/1"}, {"full_name": "a/1"}, {"full_name": "a/2", "domain": None},
                           {"full_name": "a/3", "stars": "-4"}, {"full_name": "a/4"}])
    a = cleaning.cleaning_audit(raw).collect()[0]
    assert (a.rows_read, a.duplicates_removed, a.missing_removed, a.negative_removed, a.rows_kept, a.rows_removed) \
        == (5, 1, 1, 1, 2, 3)
    per_file = cleaning.audit_by_source_file(raw).collect()[0]
    assert per_file.rows_kept + per_file.rows_duplicate + per_file.rows_invalid == per_file.rows_read
