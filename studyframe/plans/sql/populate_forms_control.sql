-- uses: control_of_the_day
SELECT * FROM control_of_the_day
