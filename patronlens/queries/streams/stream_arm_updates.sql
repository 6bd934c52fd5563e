-- uses: arm_statistics
SELECT arm, rewards, stored.alpha + learned.alpha - 1 AS alpha, stored.beta + learned.beta - 1 AS beta
FROM bandit_arms AS stored JOIN arm_statistics AS learned USING (arm)
