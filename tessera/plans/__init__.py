"""End-to-end jobs of each workload, with reference SQL beside them."""
