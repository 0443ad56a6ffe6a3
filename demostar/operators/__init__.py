"""DataFrame -> DataFrame building blocks of the loads, reports and audits."""
