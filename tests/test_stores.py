"""Stored stage tables: reuse when complete, rebuild when interrupted or forced."""

import os
import tempfile

from panelcast.plans.master import reuse_or_build


def _folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_reuse_or_build_cycle(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "master")
    small = _folder("sf0.001")
    built = reuse_or_build(spark, small, store).count()
    assert os.path.exists(os.path.join(store, "_SUCCESS"))
    # a complete copy is returned as stored, whatever the input folder
    assert reuse_or_build(spark, _folder("sf0.01"), store).count() == built
    # a write interrupted before its marker counts as absent and is rebuilt
    os.remove(os.path.join(store, "_SUCCESS"))
    assert reuse_or_build(spark, _folder("sf0.01"), store).count() != built
    assert reuse_or_build(spark, small, store, force=True).count() == built
