"""Incremental versions of the ingest and maintenance jobs.

Each job is a Structured Streaming query over the raw tables read as file
streams. Progress (the files read) and any aggregation state live in the
query's checkpoint folder, so a stopped query restarts where it left off;
results are kept in Parquet tables that each micro-batch updates
idempotently, so a replayed batch after a failure leaves no duplicates.

* :mod:`~courtline.streaming.box_ingest` -- latest version of each team-game,
  with unparseable rows quarantined;
* :mod:`~courtline.streaming.player_games` -- player rows merged by key,
  newest scrape winning;
* :mod:`~courtline.streaming.closing_totals` -- each game's closing total and
  graded team-games as odds and box rows arrive;
* :mod:`~courtline.streaming.rolling_form` -- three-game rolling team means,
  recomputed for the teams that late rows reach.
"""
