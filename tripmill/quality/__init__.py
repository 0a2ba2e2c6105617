"""Read-only data quality audits and profiles of trips, published files, downloads and lakes."""
