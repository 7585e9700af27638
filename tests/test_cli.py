"""The command line runs jobs and replaces their results."""

import os
import tempfile

import pytest

from compare import spark_rows
from marque import jobs
from marque.__main__ import main
from marque.sources.releases import read_current


def test_query_with_parameter(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "q")
    main(["query", "--name", "introduced_after", "--cutoff", "2021-06-01", "--tables", root, "--out", out])
    assert spark_rows(read_current(spark, out)) == spark_rows(jobs.introduced_after(spark, root, cutoff="2021-06-01"))


def test_unknown_parameter_is_refused(data_dir):
    root = os.path.join(data_dir, "sf0.001")
    with pytest.raises(SystemExit):
        main(["query", "--name", "lead_count_by_brand", "--brand", "X", "--tables", root, "--out", "/tmp/unused"])


def test_clean_command(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="cli-clean-", dir="/tmp")
    main(["clean", "--tables", root, "--out", out])
    assert read_current(spark, os.path.join(out, "cleaned")).count() == jobs.clean_catalog(spark, root).count()
