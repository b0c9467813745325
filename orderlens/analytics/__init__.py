"""DataFrame transformations for cleaning, feature engineering, delivery statistics and data quality audits."""
