"""Table builds, analytic queries, validations and the warehouse run."""
