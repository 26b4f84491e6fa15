"""The whole corpus pipeline on a small folder of made-up texts."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

import corpus_pipeline
from ferrule.llm.tokens import load_tokenizer, tokenizer_path
from tests.llm.conftest import ODD_TEXTS, prose


def test_pipeline_keeps_clean_documents_whole(spark, scratch):
    clean = {i: prose(i, 60 + 5 * i) for i in range(40)} | {70: prose(70, 9000)}
    key = "AKIA" + "Z7Q2" * 4  # made up
    clean[71] = prose(71, 80) + f" {key} " + prose(72, 20)
    leaked = prose(500, 40)
    docs = list(clean.items())
    docs += [(100 + i, clean[i]) for i in range(0, 40, 3)] + [(200, clean[5] + " end")]      # copies
    docs += [(300, f"{prose(301, 200)} {leaked} {prose(302, 100)}")]                          # holds a test item
    junk = ["#$ %& " * 30 + prose(400 + i, 25) for i in range(40)]
    docs += [(400 + i, t) for i, t in enumerate(junk)]
    docs += [(600 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, None), (None, ""), (1, clean[1])]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 400), 0) for i in [*range(0, 40), *range(400, 440)]],
                          "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leaked), (2, None), (3, prose(999, 30))],
                          "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = defaultdict(list)
    for piece in corpus_pipeline.run(spark, scratch).collect():
        found[piece.doc_id].append((piece.start, np.frombuffer(piece.ids, dtype="<u4").tolist()))
    decoded = {i: load_tokenizer(tokenizer_path()).decode([t for _, ids in sorted(parts) for t in ids][:-1])
               for i, parts in found.items()}
    assert set(decoded) == set(clean)
    assert key not in decoded[71] and decoded[71].startswith(prose(71, 80)) and decoded[71].endswith(prose(72, 20))
    del clean[71], decoded[71]
    assert decoded == clean
