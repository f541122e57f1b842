"""Management reports on regions, stores, cohorts and anomalous days."""
