"""Every runnable job explains itself: the README and --help are built on it."""

import inspect

from tarmac import cli


def test_every_job_has_a_docstring():
    jobs = cli.plan_jobs()
    assert len(jobs) >= 60
    missing = [name for name, fn in jobs.items() if not (inspect.getdoc(fn) or "").strip()]
    assert missing == []


def test_command_line_lists_every_job():
    names = set(cli.BATCH_JOBS) | set(cli.STREAM_JOBS)
    assert {"query", "archive-ingest", "best-legs", "stream-best-legs"} <= names
    assert cli.parser().parse_args(["best-legs", "--input", "a", "--output", "b"]).job == "best-legs"
