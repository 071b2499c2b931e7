"""Brand reports on hand-written messages: handles in any case, and replies dated before their message."""

from __future__ import annotations

import pytest

from supportlens.plans import reports


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # Made-up messages: one brand with six replies, three customers.
    def row(message, author, inbound, minute, text, answers=None):
        return message, author, inbound, f"Tue Mar 03 10:{minute:02d}:00 +0000 2026", text, None, answers

    rows = [
        row("1", "100", "True", 10, "@acme_help late parcel"),
        row("2", "200", "True", 20, "@ACME_Help wrong bill"),
        row("3", "300", "True", 30, "@Acme_Help broken"),
        row("11", "Acme_Help", "False", 5, "dated before its message", "1"),
        row("12", "Acme_Help", "False", 14, "looking into it", "1"),
        row("13", "Acme_Help", "False", 19, "dated before its message", "2"),
        *(row(str(20 + i), "Acme_Help", "False", 40, "news") for i in range(3)),
    ]
    folder = tmp_path_factory.mktemp("brand_replies")
    columns = ", ".join(f"{c} string" for c in reports.RAW_COLUMNS)
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/raw_messages.parquet")
    return str(folder)


def test_first_reply_is_not_before_its_message(spark, tables):
    (row,) = reports.brand_first_response_time(spark, tables).collect()
    assert (row.author_id, row.n_answered, row.mean_seconds) == ("Acme_Help", 1, 240.0)


def test_handles_match_in_any_case(spark, tables):
    (row,) = reports.unanswered_by_brand(spark, tables).collect()
    assert (row.author_id, row.n_messages, row.n_answered) == ("acme_help", 3, 2)


def test_backlog_counts_no_early_reply(spark, tables):
    (row,) = reports.brand_reply_backlog(spark, tables).collect()
    assert (row.author_id, row.n_asked, row.n_answered, row.backlog) == ("acme_help", 3, 1, 2)


def test_no_repeated_contact(spark, tables):
    (row,) = reports.repeat_contacts(spark, tables).collect()
    assert (row.author_id, row.n_contacts, row.n_repeat) == ("acme_help", 3, 0)
