"""Models of trips and complaints, fitted with MLlib."""
