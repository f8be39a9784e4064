SELECT dimension, score FROM dq_issues WHERE domain = 'sensor'
