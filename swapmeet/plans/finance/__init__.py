"""Finance jobs: payment reconciliation, seller statements and data consistency audits."""
