"""The command line lists jobs and runs one."""

import contextlib
import io

from mailscope.__main__ import jobs, main


def test_runs_a_job(spark, small):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["run", "corpus_count", small]) == 0
    assert out.getvalue().strip().splitlines()[-1] == "1"
    assert main(["run", "no_such_job", small]) == 2
