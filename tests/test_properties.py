"""Laws that hold whatever the data's partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from supportlens.functions import text as T
from supportlens.operators import curation as C
from supportlens.operators import features as FE


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "raw_messages.parquet"))


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_curation_does_not_depend_on_partitioning(spark, raw, parts):
    base = sorted(C.curate(raw).collect(), key=repr)
    assert sorted(C.curate(raw.repartition(parts)).collect(), key=repr) == base


def test_curated_rows_are_the_inbound_rows(raw):
    assert C.curate(raw).count() == raw.where(T.flag_is_true("inbound")).count()


@pytest.mark.parametrize("parts", [1, 7])
def test_numbering_does_not_depend_on_partitioning(raw, parts):
    rows = C.typed_inbound(raw).select("message_id", "created_at", "clean_text")
    a = C.number_rows(rows, C.time_order()).select("seq_no", "message_id").collect()
    b = C.number_rows(rows.repartition(parts), C.time_order()).select("seq_no", "message_id").collect()
    assert sorted(a) == sorted(b)


def test_label_decoding_undoes_encoding(spark, odd_dir):
    labeled = spark.read.parquet(os.path.join(odd_dir, "labeled_texts.parquet"))
    names = FE.label_names(labeled)
    decoded = labeled.select(
        "category", F.element_at(F.array(*[F.lit(n) for n in names]), FE.encode_label(F.col("category"), names) + 1).alias("back")
    )
    assert decoded.where(~F.col("category").eqNullSafe(F.col("back"))).count() == 0
    assert sorted(r.label for r in FE.label_dictionary(labeled).collect()) == list(range(len(names)))
