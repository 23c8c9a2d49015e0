import threading

import pytest

from scrimlake.session import cached, side_by_side


def test_action_waits_only_for_its_dependencies(spark):
    completed, unblock_event = [], threading.Event()
    with side_by_side(spark) as submit:
        blocked_action = submit(unblock_event.wait, 60)
        submit(completed.append, "dependant", after=[blocked_action])
        submit(unblock_event.set, after=[submit(completed.append, "independent")])
    assert completed == ["independent", "dependant"]


def test_failure_skips_downstream_actions_and_raises_on_exit(spark):
    completed = []
    with pytest.raises(ValueError, match="no number"), side_by_side(spark) as submit:
        submit(completed.append, "dependant", after=[submit(int, "no number")])
        submit(completed.append, "independent")
    assert completed == ["independent"]


def test_cached_dataframe_is_unpersisted_after_failure(spark):
    with pytest.raises(OSError), cached(spark.range(7)) as df:
        assert df.storageLevel.useDisk
        raise OSError("simulated failure")
    assert not df.storageLevel.useDisk
