"""Registry of built-in queries, keyed by function name, for the command line and notebooks."""

from leaguetally.jobs.corrections import merge_key_edits, regrade_after_edits
from leaguetally.jobs.file_leagues import first_week_run, later_week_run, weekly_run
from leaguetally.jobs.key_drafts import draft_next_key
from leaguetally.jobs.live_season import live_workbook_season
from leaguetally.jobs.publishing import (
    archive_previous_results,
    publish_results_csv,
    publish_scored_detail,
)
from leaguetally.jobs.run_log import replay_run_requests
from leaguetally.models.chances import win_chances
from leaguetally.models.consensus import weighted_consensus
from leaguetally.models.forecast import forecast_final_standing
from leaguetally.models.free_text import judge_appeals, judge_free_text
from leaguetally.models.questions import fit_skill_and_difficulty, question_statistics
from leaguetally.models.rivals import approx_nearest_rivals
from leaguetally.models.segments import pick_segments
from leaguetally.plans.audits.entries import (
    split_answer_audit,
    submission_times,
    team_name_variants,
    validate_submissions,
)
from leaguetally.plans.audits.keys import (
    key_changes,
    key_disagreements,
    validate_answer_keys,
    validate_key_workbooks,
)
from leaguetally.plans.audits.marks import (
    audit_sample,
    loose_match_audit,
    near_miss_answers,
)
from leaguetally.plans.audits.results import (
    audit_published_results,
    restate_published_results,
    roster_changes,
)
from leaguetally.plans.audits.runs import audit_run_requests, check_league_files
from leaguetally.plans.boards.detail import (
    grid_section_scores,
    score_change_by_question,
    score_responses,
    team_scorecards,
)
from leaguetally.plans.boards.distribution import approx_score_quantiles, score_rollup
from leaguetally.plans.boards.final import (
    latest_entry_standings,
    prize_shares,
    tie_break_standings,
)
from leaguetally.plans.boards.outlook import title_contenders, what_if_leaders
from leaguetally.plans.boards.weekly import (
    biggest_movers,
    overall_ranking,
    rank_movement,
    team_season_summary,
    top_teams,
    weekly_standings,
)
from leaguetally.plans.ingest.catalogs import export_question_catalog, question_catalog
from leaguetally.plans.ingest.responses import (
    melt_columns,
    reload_saved_responses,
    reshape_form_exports,
    reshape_responses,
)
from leaguetally.plans.ingest.uploads import (
    infer_workbook_columns,
    read_form_exports,
    read_key_workbooks,
    read_previous_results,
)
from leaguetally.plans.picks.combinations import frequent_pick_sets
from leaguetally.plans.picks.copies import copied_entries, copy_rings
from leaguetally.plans.picks.popularity import crowd_entry, pick_distribution
from leaguetally.plans.picks.sketches import (
    approx_distinct_answers,
    approx_top_statements,
)
from leaguetally.plans.picks.spellings import canonical_spellings
from leaguetally.plans.steps.files import (
    season_responses,
    stored_archives,
    stored_detail,
    stored_export_responses,
    stored_form_records,
    stored_hosted_responses,
    stored_key_lines,
    stored_leaderboards,
    stored_previous_results,
    stored_templates,
)
from leaguetally.plans.steps.forms import (
    form_answer_columns,
    form_cells,
    form_named_by_position,
    form_without_times,
    normalised_answers,
    split_cells,
    two_part_cells,
    two_part_pieces,
)
from leaguetally.plans.steps.headers import (
    catalog_in_order,
    grid_headers,
    header_labels,
    header_points,
    header_rows,
    header_stems,
    header_subjects,
    numbered_headers,
    trimmed_headers,
)
from leaguetally.plans.steps.marking import (
    answer_scores,
    answers_with_key,
    contained_matches,
    exact_matches,
    marked_answers,
)
from leaguetally.plans.steps.reporting import (
    combined_history,
    leaderboard_for_display,
    leaderboard_history,
    newest_standings,
    newest_totals,
    published_in_standard_order,
    published_scores_ranked,
    request_dates,
    teams_with_published_figures,
    totals_in_order,
)
from leaguetally.streaming.hourly import stream_hourly_entries
from leaguetally.streaming.key_edits import stream_regrade
from leaguetally.streaming.leaderboard import stream_live_standings
from leaguetally.streaming.responses import stream_ingest_responses
from leaguetally.streaming.roster import stream_team_roster
from leaguetally.streaming.workbooks import stream_score_workbooks

_REPORTS_AND_JOBS = (
    first_week_run,
    later_week_run,
    live_workbook_season,
    publish_scored_detail,
    draft_next_key,
    replay_run_requests,
    question_catalog,
    reshape_responses,
    reload_saved_responses,
    score_responses,
    weekly_standings,
    rank_movement,
    read_form_exports,
    export_question_catalog,
    reshape_form_exports,
    read_key_workbooks,
    infer_workbook_columns,
    read_previous_results,
    archive_previous_results,
    publish_results_csv,
    check_league_files,
    melt_columns,
    validate_answer_keys,
    validate_submissions,
    submission_times,
    split_answer_audit,
    audit_run_requests,
    audit_published_results,
    roster_changes,
    team_name_variants,
    loose_match_audit,
    near_miss_answers,
    key_changes,
    key_disagreements,
    merge_key_edits,
    regrade_after_edits,
    score_change_by_question,
    latest_entry_standings,
    title_contenders,
    what_if_leaders,
    overall_ranking,
    top_teams,
    biggest_movers,
    team_season_summary,
    score_rollup,
    tie_break_standings,
    prize_shares,
    team_scorecards,
    grid_section_scores,
    pick_distribution,
    crowd_entry,
    question_statistics,
    audit_sample,
    frequent_pick_sets,
    copied_entries,
    copy_rings,
    canonical_spellings,
    weighted_consensus,
    stream_ingest_responses,
    stream_live_standings,
    stream_regrade,
    stream_score_workbooks,
    stream_team_roster,
    stream_hourly_entries,
    approx_score_quantiles,
    approx_distinct_answers,
    approx_top_statements,
    approx_nearest_rivals,
    pick_segments,
    forecast_final_standing,
    fit_skill_and_difficulty,
    win_chances,
    judge_free_text,
    judge_appeals,
    validate_key_workbooks,
    restate_published_results,
)

_SINGLE_STEPS = (
    stored_form_records,
    stored_export_responses,
    stored_key_lines,
    stored_previous_results,
    stored_templates,
    stored_hosted_responses,
    stored_detail,
    stored_archives,
    stored_leaderboards,
    form_without_times,
    form_named_by_position,
    form_answer_columns,
    leaderboard_for_display,
    published_in_standard_order,
    two_part_cells,
    grid_headers,
    exact_matches,
    contained_matches,
    form_cells,
    split_cells,
    header_rows,
    answers_with_key,
    teams_with_published_figures,
    newest_totals,
    published_scores_ranked,
    totals_in_order,
    catalog_in_order,
    combined_history,
    numbered_headers,
    trimmed_headers,
    header_stems,
    header_points,
    header_subjects,
    header_labels,
    normalised_answers,
    two_part_pieces,
    answer_scores,
    request_dates,
    marked_answers,
    season_responses,
    newest_standings,
    leaderboard_history,
    weekly_run,
)

QUERIES = {query.__name__: query for query in (*_REPORTS_AND_JOBS, *_SINGLE_STEPS)}
