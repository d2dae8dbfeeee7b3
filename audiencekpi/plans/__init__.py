"""End-to-end plans: the catalog build, membership, daily snapshot and the runs over a table folder."""
