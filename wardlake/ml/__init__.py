"""Random forests for treatment cost and readmission: features, training, scoring and run logs."""
