-- include: _kept_features
SELECT * FROM centered_leaderboard
