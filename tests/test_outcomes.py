"""Import outcomes and step rules agree with a one-export-at-a-time model of the import."""

from sequential_model import final_steps, outcomes
from sparkmigrate.plans import processes


def test_import_outcomes_match_sequential_model(spark, tables_dir):
    got = {r.folder: (r.process_id, r.status, r.reason)
           for r in processes.import_outcomes(spark, tables_dir).collect()}
    assert got == outcomes(tables_dir)


def test_outcome_reasons_are_known(spark, tables_dir):
    rows = processes.import_outcomes(spark, tables_dir).collect()
    assert {r.reason for r in rows} <= {None, "no_export", "unparsable", "missing_field", "bad_number", "id_in_use"}
    assert all((r.status == "FINISH") == (r.reason is None) for r in rows)


def test_apply_step_rules_match_sequential_model(spark, tables_dir):
    want = {(p, s["pos"]): (s["title"], s["step_order"]) for p, (_, steps) in final_steps(tables_dir).items()
            for s in _unreopened(steps)}
    got = {(r.export_path, r.pos): (r.title, r.step_order)
           for r in processes.apply_step_rules(spark, tables_dir).collect()}
    assert got == want


def test_reopen_stalled_matches_sequential_model(spark, tables_dir):
    want = {(p, s["pos"]): (s["title"], s["status"], s["reopened"])
            for p, (_, steps) in final_steps(tables_dir).items() for s in steps}
    got = {(r.export_path, r.pos): (r.title, r.status, r.reopened)
           for r in processes.reopen_stalled(spark, tables_dir).collect()}
    assert got == want


def test_step_status_by_project_matches_sequential_model(spark, tables_dir):
    steps, reopened = {}, {}
    for project, final in final_steps(tables_dir, only_finished=True).values():
        for s in final:
            steps[(project, s["status"])] = steps.get((project, s["status"]), 0) + 1
        reopened[project] = reopened.get(project, 0) + any(s["reopened"] for s in final)
    got = {(r.project, r.status): (r.steps, r.reopened)
           for r in processes.step_status_by_project(spark, tables_dir).collect()}
    assert got == {k: (v, reopened[k[0]]) for k, v in steps.items()}


def _unreopened(steps):
    """Steps as the rules left them, before the stalled-workflow repair."""
    return [dict(s, status=s["status"] if not s["reopened"] else 0) for s in steps]

