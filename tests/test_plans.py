"""Plan shape: no Python evaluation in feature and link jobs, no shuffle in featurizing and
scoring, filters and column pruning reaching the Parquet scan."""

import contextlib
import io
from mailscope.plans import corpus, index

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_features_stay_in_the_jvm_without_shuffle(spark, small):
    text = plan_text(corpus.email_structural_features(spark, small))
    assert not any(n in text for n in PYTHON_NODES)
    assert "Exchange" not in text


def test_search_pushes_filters_and_prunes_columns(spark, small):
    text = plan_text(index.email_search(spark, small))
    assert "PushedFilters: [IsNotNull(date), IsNotNull(prediction), GreaterThanOrEqual(date" in text
    assert "EqualTo(prediction,1.0)" in text
    assert "urls" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "TakeOrderedAndProject" in text
