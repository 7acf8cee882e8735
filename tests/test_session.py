"""Working folders must be visible to every executor."""

from __future__ import annotations

import pytest

from tidemark.session import require_shared


def test_a_cluster_needs_a_shared_folder(spark, tmp_path):
    require_shared(spark, str(tmp_path), "local[8]")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        require_shared(spark, str(tmp_path), "spark://host:7077")
