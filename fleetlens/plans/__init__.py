"""End-to-end jobs: reports, rollup maintenance, loading and the fleet report."""
