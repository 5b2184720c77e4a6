"""Data quality audits of deliveries, logs, sensors and layers."""
