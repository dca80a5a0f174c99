SELECT * FROM conformed_review_decisions
