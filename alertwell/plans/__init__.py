"""End-to-end flows and the reports built on them."""
