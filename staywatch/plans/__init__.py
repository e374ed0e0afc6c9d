"""Jobs composed from the operators: the nightly run, its writer, backfills, exports."""
