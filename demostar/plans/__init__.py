"""Jobs: fact building, warehouse loads, reports and audits."""
