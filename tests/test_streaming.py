"""Streaming upserts: arrival order, batching, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from panelspark.plans import scores
from panelspark.sources.schemas import ASSESSMENT_SCORES
from panelspark.streaming import releases
from tests.helpers import assert_same_rows, rows_of


def _releases():
    # Made-up releases: revisions, exact copies, a NULL latest value and a late release.
    t = [dt.datetime(2020, 1, 1) + dt.timedelta(days=30 * i) for i in range(6)]
    rows = []
    for unit in range(1, 6):
        for rede in ["municipal", "estadual", "publica"]:
            for serie in [5, 9]:
                for year in [2019, 2021]:
                    rows.append((year, unit, rede, "total", serie, "LP", 200.0 + unit + serie, t[0]))
    rows.append((2019, 1, "municipal", "total", 5, "LP", 250.0, t[3]))
    rows.append((2019, 1, "municipal", "total", 5, "LP", 250.0, t[3]))
    rows.append((2019, 1, "municipal", "total", 5, "LP", 100.0, t[1]))
    rows.append((2021, 2, "estadual", "total", 9, "LP", None, t[5]))
    rows.append((2021, 3, "municipal", "total", 5, "LP", 199.99, t[4]))
    return rows


def _chunks(rows, n_files, seed):
    rng = random.Random(seed)
    rows = rows[:]
    rng.shuffle(rows)
    return [rows[i::n_files] for i in range(n_files)]


def _write_file(chunk, folder, i):
    """One release file, laid out like the source tables (a single Parquet file)."""
    cols = ASSESSMENT_SCORES.fieldNames()
    pdf = pd.DataFrame(chunk, columns=cols).astype({"ano": "int32", "serie": "int32", "id_municipio": "int64"})
    table = pa.Table.from_pandas(pdf, schema=pa.schema([
        ("ano", pa.int32()), ("id_municipio", pa.int64()), ("rede", pa.string()), ("localizacao", pa.string()),
        ("serie", pa.int32()), ("disciplina", pa.string()), ("media", pa.float64()),
        ("published_at", pa.timestamp("us"))]), preserve_index=False)
    pq.write_table(table, os.path.join(folder, f"assessment_scores_{i}.parquet"))


def _write_files(rows, folder, n_files, seed):
    for i, chunk in enumerate(_chunks(rows, n_files, seed)):
        _write_file(chunk, folder, i)


def test_stream_equals_batch_after_restart(spark):
    rows = _releases()
    src = tempfile.mkdtemp(prefix="src-")
    out = tempfile.mkdtemp(prefix="out-")
    chunks = _chunks(rows, 4, seed=3)
    # First run sees two files, one per batch; then the stream stops.
    for i in range(2):
        _write_file(chunks[i], src, i)
    target, cp = os.path.join(out, "current"), os.path.join(out, "cp")
    releases.start_current_scores_stream(spark, src, "assessment_scores_*", target, cp, 1).awaitTermination()
    # The rest arrives later; the restarted stream resumes from its checkpoint.
    for i in range(2, 4):
        _write_file(chunks[i], src, i)
    releases.start_current_scores_stream(spark, src, "assessment_scores_*", target, cp, 1).awaitTermination()
    expected = scores.current_scores(spark.createDataFrame(rows, ASSESSMENT_SCORES))
    assert_same_rows(rows_of(releases.current_scores_table(spark, target)), rows_of(expected))


def test_a_cleared_checkpoint_restores_no_old_scores(spark):
    key = (2019, 1, "municipal", "total", 5, "LP")
    first, later = [(*key, 1.0, dt.datetime(2020, 1, 1))], [(*key, 2.0, dt.datetime(2020, 6, 1))]
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    target, cp = os.path.join(out, "current"), os.path.join(out, "cp")
    for i, rows in enumerate((first, later)):
        _write_file(rows, src, i)
        releases.start_current_scores_stream(spark, src, "assessment_scores_*", target, cp, 1).awaitTermination()
    # The checkpoint is lost, and a newer release has arrived meanwhile.
    os.rename(cp, os.path.join(out, "lost"))
    _write_file([(*key, 3.0, dt.datetime(2020, 9, 1))], src, 2)
    releases.start_current_scores_stream(spark, src, "assessment_scores_*", target, cp).awaitTermination()
    assert [r["media"] for r in releases.current_scores_table(spark, target).collect()] == [3.0]
    assert not os.listdir(os.path.join(target, "_staging"))


def test_replayed_batch_is_idempotent(spark):
    rows = _releases()
    out = tempfile.mkdtemp(prefix="out-")
    target = os.path.join(out, "current")
    df = spark.createDataFrame(rows, ASSESSMENT_SCORES)
    releases.upsert_current_scores(spark, df, target, 0)
    releases.upsert_current_scores(spark, df, target, 0)
    releases.upsert_current_scores(spark, df, target, 1)
    assert_same_rows(rows_of(releases.current_scores_table(spark, target)), rows_of(scores.current_scores(df)))


def test_incremental_panel_equals_full_panel(spark):
    rows = _releases()
    src = tempfile.mkdtemp(prefix="src-")
    out = tempfile.mkdtemp(prefix="out-")
    _write_files(rows, src, 3, seed=11)
    releases.start_panel_stream(spark, src, "assessment_scores_*", os.path.join(out, "cur"),
                                os.path.join(out, "panel"), os.path.join(out, "cp"), 1).awaitTermination()
    got = releases.panel_table(spark, os.path.join(out, "panel"))
    full = scores.build_panel(scores.current_scores(spark.createDataFrame(rows, ASSESSMENT_SCORES)))
    assert_same_rows(rows_of(got.select("disciplina", "ano", "id_municipio", "media")), rows_of(full))


def test_stream_jobs_on_tables(spark, sf001):
    got = releases.score_release_stream_upsert(spark, sf001)
    assert_same_rows(rows_of(got), rows_of(scores.score_releases_latest(spark, sf001)))
    panel = releases.score_panel_incremental(spark, sf001)
    assert_same_rows(rows_of(panel.select("disciplina", "ano", "id_municipio", "media")),
                     rows_of(scores.score_panel_frame(spark, sf001)))
