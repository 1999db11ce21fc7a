"""Jobs around the trained model: its loss by tree, obfuscated texts, and replacing it behind the gates."""

from __future__ import annotations

import os

import pytest
from conftest import data_root

from triagelens.config import BoostingParams
from triagelens.plans import jobs


@pytest.fixture(scope="module")
def source():
    return os.path.join(data_root(), "sf0.001")


def test_a_saved_model_is_loaded_without_labelling_history(spark, source, monkeypatch):
    first, cfg = jobs.audit_model(spark, source)

    def refuse(*args):
        raise AssertionError("history was split again")

    monkeypatch.setattr(jobs, "training_split", refuse)
    again, same = jobs.audit_model(spark, source)
    assert same == cfg and again.fitted == first.fitted and (again.trees.value == first.trees.value).all()


SMALL_MODEL = BoostingParams(trees=3, depth=2)


def counted(monkeypatch, owner, name: str) -> list:
    """Calls of a function from now on, which still does its work."""
    calls, own = [], getattr(owner, name)
    monkeypatch.setattr(owner, name, lambda *args, **more: (calls.append(args), own(*args, **more))[1])
    return calls


def test_an_ablation_study_stores_history_once(spark, source, monkeypatch):
    monkeypatch.setattr(jobs, "ABLATION_MODEL", SMALL_MODEL)
    calls = counted(monkeypatch, jobs.X, "stored")
    assert {r["variant"] for r in jobs.ablation_study(spark, source).collect()} == {"text_only", "time_only", "fused"}
    assert len(calls) == 1
