"""Check that scoring and tokenisation plans evaluate each UDF once and never shuffle the text."""

import pytest

from stakewatch.llm import packing, quality, toxicity
from stakewatch.llm.lexicon import Lexicon
from stakewatch.sources.tables import read_table

OPERATORS = {
    "cut": lambda docs, tokenizer_dir: packing.chunk_documents(
        docs, f"{tokenizer_dir}/word_bpe_49k.json"
    ),
    "score toxicity": lambda docs, _: toxicity.score_toxicity(docs),
    "drop toxic": lambda docs, _: toxicity.drop_toxic(docs, Lexicon()),
    "drop junk": lambda docs, _: quality.drop_low_quality(
        docs, quality.train_quality_model(docs.limit(0))
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_plan_has_single_python_eval_and_no_shuffle(
    spark, sample_dir, tokenizer_dir, name, capsys
):
    OPERATORS[name](read_table(spark, sample_dir, "documents"), tokenizer_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
