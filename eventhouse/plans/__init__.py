"""Multi-step jobs: staging, the warehouse loads, reports and load diagnostics."""
