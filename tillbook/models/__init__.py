"""Statistical models of returns, ratings, customers and demand."""
