"""Counts kept from new archive files equal a full recount after every run."""

import pytest

from asklens.plans import archive
from asklens.streaming.counts import ArchiveCounts


def recount(spark, folder):
    """The same counts from the batch jobs, over ``folder`` as it is now."""
    out = {("word", r.word): r["count"] for r in archive.batch_word_counts(spark, folder).collect()}
    out |= {("tag", r.tag): r["count"] for r in archive.batch_tag_counts(spark, folder).collect()}
    return out | {("month", r.month_year): r.questions
                  for r in archive.monthly_question_counts(spark, folder).collect() if r.questions}


def counted(df):
    rows = df.collect()
    out = {(r.measure, r.item): r["count"] for r in rows}
    assert len(out) == len(rows)
    return out


def test_counts_of_the_stored_archive(spark, tables_dir):
    assert counted(archive.refresh_counts_from_new_files(spark, tables_dir)) == recount(spark, tables_dir)
    assert counted(archive.refresh_counts_from_new_files(spark, tables_dir)) == recount(spark, tables_dir)


class Failing(ArchiveCounts):
    """Stores a batch, then fails before the stream can note that it is done."""

    def __call__(self, batch, batch_id):
        super().__call__(batch, batch_id)
        raise RuntimeError("made up for the test")
