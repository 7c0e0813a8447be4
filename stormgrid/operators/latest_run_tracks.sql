-- Every track of the newest run with that run time.
SELECT *, (SELECT max(basetime) FROM tracks) AS latest FROM tracks WHERE basetime = (SELECT max(basetime) FROM tracks)
